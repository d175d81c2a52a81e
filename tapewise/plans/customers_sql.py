"""DuckDB SQL reference implementations of the customer queries."""

CUSTOMER_LOOKUP_JOB = (
    "SELECT id, name FROM customers WHERE name IN ('cbeeb', 'bfdcc', 'eefaf')"
)

CUSTOMER_BULK_LOOKUP = """
SELECT request_id, name, id, customers.name IS NOT NULL AS found FROM name_requests LEFT JOIN customers USING (name)"""
