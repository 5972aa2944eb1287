"""Run multi-statement SQL scripts, such as a team's reports on an attached warehouse."""

import re

from pyspark.sql import DataFrame, SparkSession

# Match strings, quoted identifiers and comments as single tokens, as they may contain semicolons.
_TOKEN_PATTERN = re.compile(
    r"""(?P<blank>\s+|--[^\n]*|/\*.*?\*/)|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|.""",
    re.DOTALL,
)


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments. Nested block comments are not supported."""
    statements, start = [], None
    for token in _TOKEN_PATTERN.finditer(f"{script}\n;"):
        if token[0] == ";":
            if start is not None:
                statements.append(script[start : token.start()].strip())
            start = None
        elif start is None and not token["blank"]:
            start = token.start()
    return statements


def run_script(spark: SparkSession, script: str) -> list[DataFrame]:
    """Run the statements in order, and return the results of those that have columns."""
    results = map(spark.sql, split_statements(script))
    return [result for result in results if result.columns]
