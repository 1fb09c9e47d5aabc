"""Define the named views imported by the dashboard and publish them as datasets."""
