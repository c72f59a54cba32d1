"""Sources and sinks: raw landing tables, API payloads, bronze snapshots, warehouse tables."""
