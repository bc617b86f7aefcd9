"""Writers of report tables and workbooks."""
