"""Jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

SQL files beside a job state the same result in plain SQL over the raw tables;
the tests compare the two.
"""

from importlib import resources


def load_sql(name: str) -> str:
    """Text of the SQL statement ``name``.sql kept beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
