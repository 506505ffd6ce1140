"""Reading inputs and storing outputs: tables, landed CSV files, CSV panels, stored runs."""
