"""Text checks and normal forms for country names and exported fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Unicode counts as white space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.trim(c, F.lit(WHITE_SPACE))


def _normal_forms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip(WHITE_SPACE).lower())


def country_normal_form(c: Column) -> Column:
    """Unicode NFC, surrounding white space removed, lower case.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    pandas UDF. Apply it to distinct country texts (a few hundred values),
    never to every line.
    """
    return F.pandas_udf(_normal_forms, "string")(c)


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL; everything else is kept byte for byte."""
    return F.when(c != F.lit(""), c)
