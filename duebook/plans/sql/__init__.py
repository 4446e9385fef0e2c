"""Reference implementations of the plans in DuckDB SQL, used for expected results in tests.

Each file is named after the plan or shared step it computes. Queries read the input tables by
name, and a ``${other}`` placeholder refers to the result of another file.
"""

import re
from importlib.resources import files


def exists(name: str) -> bool:
    """Return whether the named query exists. Estimates and fitted models have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load(name: str) -> str:
    """Load the named query, recursively inlining referenced files as subqueries."""
    statement = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load(match[1])})", statement)
