"""SQL quoting for the few statements with no DataFrame API equivalent, such as CREATE TABLE and CREATE VIEW."""


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a string literal. Also escapes `$` to prevent Spark variable substitution inside the literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
