"""PySpark jobs for shop traffic, live sales, customer data and flight reporting."""
