"""Extract the request, response and duration from integration call logs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

from chattrail.functions.text import between
from chattrail.vocabulary import DURATION_PATTERN, CallForm


def has_payloads(text: Column, form: CallForm) -> Column:
    return text.contains(form.request) & text.contains(form.response)


def request(text: Column, form: CallForm) -> Column:
    return between(text, form.request, form.response)


def response(text: Column, form: CallForm) -> Column:
    return between(text, form.response, form.response_end)


def duration_ms(text: Column) -> Column:
    """Extract the first total duration in the message, or null if it is missing or overflows a bigint."""
    return nullif(regexp_extract(text, DURATION_PATTERN, 1), lit("")).try_cast("bigint")
