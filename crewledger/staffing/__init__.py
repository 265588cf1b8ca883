"""Jobs that change employee records: hires, managers, dismissals, raises and updates."""
