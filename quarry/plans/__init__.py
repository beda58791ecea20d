"""Whole jobs over a folder of raw tables. Each job function takes the session and the
tables folder (plus parameters with defaults) and returns its result as a DataFrame;
jobs that publish a table write it under ``quarry.session.shared_root`` first and
return the stored copy."""
