SELECT * FROM ${training_entries}
