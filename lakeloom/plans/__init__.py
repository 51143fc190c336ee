"""Jobs that read a folder of tables and compose operators into reports and builds."""
