"""Load landing files into typed raw tables and keep those tables up to date."""
