"""Column expressions shared by the operators. All use Spark built-ins, with no Python UDFs."""
