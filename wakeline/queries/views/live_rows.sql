SELECT * FROM last_events WHERE op <> 'D'
