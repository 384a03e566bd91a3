SELECT * EXCLUDE (route, received_at) FROM ${ticket_table_load}
