"""Load dimension and fact tables from staging."""
