SELECT * EXCLUDE (loaded_before) FROM loadable_records WHERE NOT loaded_before
