"""Reading inputs: tables, date windows, holdout files, snapshots and exports."""
