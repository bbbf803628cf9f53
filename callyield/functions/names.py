"""Quoting for column names from file headers, which may contain dots, spaces or backticks."""


def quoted(name: str) -> str:
    """Quote the name as a Spark identifier, so that it is not parsed as a nested field path."""
    return "`" + name.replace("`", "``") + "`"
