"""Unicode Script property of characters, named by the Unicode long names.

The JVM knows the Script property of every code point
(``java.lang.Character.UnicodeScript``); Spark's ``reflect`` calls it without
leaving the JVM.  Its enum names are the long names in upper case with
underscores, so title-casing each part gives the Unicode name; the only
name that does not follow that rule is listed below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts ignored when deciding whether a word mixes writing systems.
NEUTRAL_SCRIPTS = ("Common", "Inherited")

# Unicode long names that are not the title-cased JVM enum name.
IRREGULAR_NAMES = {"SIGNWRITING": "SignWriting"}


def code_point(ch: Column) -> Column:
    """Code point of a one-character string."""
    return F.ascii(ch)


def script_of(ch: Column) -> Column:
    """Unicode long script name of a one-character string, such as ``Latin`` or ``Old_Italic``."""
    enum_name = F.call_function("reflect", F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), code_point(ch))
    titled = F.regexp_replace(F.initcap(F.regexp_replace(enum_name, "_", " ")), " ", "_")
    out = titled
    for raw, name in IRREGULAR_NAMES.items():
        out = F.when(enum_name == raw, F.lit(name)).otherwise(out)
    return out


def characters(word: Column) -> Column:
    """Array of the code points of ``word`` as one-character strings."""
    return F.regexp_extract_all(word, F.lit("(?s)."), 0)
