"""Team name normalization for matching."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column) -> Column:
    """Normalize ``name`` by stripping accents, lowercasing, and trimming and collapsing whitespace.

    Spark has no Unicode decomposition, so this uses a pandas UDF: apply it to distinct names only.
    """

    def normalize(text: str) -> str:
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char) != "Mn"
        )
        return re.sub(r"[ \t\n\v\f\r]+", " ", "".join(base_chars).lower()).strip(" ")

    @F.pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return fold_names(name)
