"""The reports and jobs.  Each function takes DataFrames and parameters and returns a
lazy DataFrame; reading inputs and writing outputs is left to ``fleetflow.jobs``."""
