"""Reading raw tables and writing the bronze, silver, gold and reject layers."""
