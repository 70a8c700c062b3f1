"""Quote column names for use in SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
