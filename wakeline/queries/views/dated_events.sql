SELECT * FROM typed_events WHERE usable AND commit_ts IS NOT NULL
