"""Package names declared by root manifests.

``package.json`` is read inside the JVM with ``from_json``. TOML has no
Spark reader, so ``pyproject.toml`` goes through a vectorized (Arrow-batched)
pandas UDF around the standard library's ``tomllib``; it is the only Python
that runs per row, and it sees one manifest at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datatrail.sources.pages import whole_object

MANIFEST_RESULT = T.StructType([
    T.StructField("parsed", T.BooleanType(), False),
    T.StructField("package_name", T.StringType(), True),
])


def toml_package_name(content: Column) -> Column:
    """(parsed, package_name) of each pyproject.toml text: parsed when the
    text is valid TOML; the name is project.name, else tool.poetry.name, when
    that is text.

    The parser is defined inside this factory so that it travels to the
    executors by value, with no need to install this package there.
    """

    def parse_one(text):
        import tomllib

        if text is None:
            return False, None
        try:
            doc = tomllib.loads(text)
        except (tomllib.TOMLDecodeError, ValueError, TypeError, RecursionError):
            return False, None
        project = doc.get("project")
        if isinstance(project, dict) and isinstance(project.get("name"), str):
            return True, project["name"]
        tool = doc.get("tool")
        poetry = tool.get("poetry") if isinstance(tool, dict) else None
        if isinstance(poetry, dict) and isinstance(poetry.get("name"), str):
            return True, poetry["name"]
        return True, None

    def parse(texts: pd.Series) -> pd.DataFrame:
        results = [parse_one(t) for t in texts]
        return pd.DataFrame({"parsed": [r[0] for r in results],
                             "package_name": [r[1] for r in results]})

    return F.pandas_udf(parse, MANIFEST_RESULT)(content)


def json_package_name(content: Column) -> Column:
    """(parsed, package_name) of a package.json text: parsed when it is one
    complete JSON object; the name when its top-level 'name' is text."""
    read = whole_object(content, "name variant")
    member = read["name"]
    name = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
    return F.struct(read.isNotNull().alias("parsed"), name.alias("package_name"))
