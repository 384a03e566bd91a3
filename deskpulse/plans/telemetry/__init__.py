"""Jobs that process athlete training logs and vital signs from the telemetry queues."""
