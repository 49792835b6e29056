"""Reference SQL definitions of the queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect, over views named after the input
tables. They are written for clarity rather than scale, and the tests validate the Spark jobs against them.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name``, recursively expanding each ``$dependency`` placeholder to a subquery."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: f"(\n{load_sql_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
