"""Decoding tracking records into typed event fields.

A record's ``value`` is read as UTF-8 (each invalid byte sequence becomes
U+FFFD) and parsed as one JSON object against the declared event schema:

* NULL, empty or unparsable payloads give NULL in every field, and so does
  anything besides the one object, such as text after it or a second object;
* a field that does not fit its type is NULL while the others are kept
  (a quoted or fractional ``time_stamp``, an ``option`` that is an object);
* a JSON number or boolean in a text field keeps its JSON text (``1.50`` stays
  ``1.50``);
* field names match exactly and unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gemlytics.functions.events import event_schema

RECORD_ID_COLUMNS = ("partition", "offset")

# The parser's own defaults also accept 'single quotes' and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# The parser rewrites fractions, exponents and minus zero.  Such a number, outside of a string, always
# follows a colon, comma or bracket; payloads without one need no further work.
MAYBE_REWRITTEN = r"[:,\[]\s*(?:-?[0-9]+[.eE]|-0)"
# What comes before the next such number (other characters, whole strings, integers; a time stamp stays
# an integer), then the number.
REWRITTEN = (
    r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:(?<="time_stamp"\s{0,9}:\s{0,9})-0|(?!-0)-?[0-9]++)(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)(?![0-9])"
)
# A field that no event has.
END_MARK = "end_mark"


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_event(value: Column, fields: Sequence[str] | None = None) -> Column:
    """Struct of the event fields parsed from a binary payload.

    The payload is parsed as the first element of an array.  A second element, which names the
    payload's hash, must follow as the last: so nothing else is in the payload, and it cannot have closed the array itself.
    """
    text = payload_text(value)
    mark = F.xxhash64(value).cast("string")
    quoted = F.when(text.rlike(MAYBE_REWRITTEN), F.regexp_replace(text, REWRITTEN, '$1"$2"')).otherwise(text)
    schema = ArrayType(event_schema(list(fields) if fields else None).add(END_MARK, StringType()))
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]')), schema, STRICT_JSON)
    only = lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[END_MARK] == mark)
    # Through a function of the array, it is parsed once and not for each use.
    return F.get(F.transform(F.array(parsed), lambda found: F.when(only(found), F.get(found, F.lit(0)).dropFields(END_MARK))), F.lit(0))


def decode_records(
    records: DataFrame,
    keep: Sequence[str] = RECORD_ID_COLUMNS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """One row per record: the ``keep`` columns, then the decoded event fields.

    ``fields`` narrows the parsed schema to the fields a consumer reads, which
    saves the parser from building the rest.

    The parsed struct is unpacked by a generator (``inline`` of a one-element
    array; a NULL struct gives one row of NULLs).  Filters on decoded fields
    cannot be pushed below a generator, so each payload is parsed once;
    through a plain projection the optimizer would copy the JSON parse into
    every pushed-down filter.
    """
    return records.select(*keep, F.inline(F.array(parse_event(F.col("value"), fields))))
