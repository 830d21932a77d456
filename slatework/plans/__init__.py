"""Jobs: operators bound to tables, pick runs, landings and reports."""
