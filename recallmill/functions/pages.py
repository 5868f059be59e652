"""File name and JSON parsing helpers for pages returned by the recall API."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from recallmill.schemas import TEXT, make_schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def is_page_name(file_name: Column) -> Column:
    """Return whether the full file name matches ``*_page_*.json``."""
    return file_name.contains("_page_") & file_name.endswith(".json")


def page_name(year: Column, offset: Column) -> Column:
    """Build the page file name for a year and offset, such as ``2016_page_001000.json``."""
    return F.format_string("%d_page_%06d.json", year, offset)


def page_year(file_name: Column) -> Column:
    """Extract the year prefix from a page file name, or return null if there is none."""
    return F.when(
        file_name.rlike(r"\A[0-9]{4}_page_"), file_name.substr(1, 4).try_cast("int")
    )


def manifest_file_names(paths: Column) -> Column:
    """Return the distinct file names in a manifest's list of paths."""
    names = F.transform(
        F.array_compact(paths), lambda path: F.substring_index(path, "/", -1)
    )
    return F.array_distinct(names)


def parse_strict_json_object(body: Column, schema: StructType) -> Column:
    """Parse ``body`` as exactly one JSON object matching ``schema``, or return null.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    Wrapping the body in an envelope forces the parser to consume all of it in the same pass. Two
    sentinels containing the body's hash surround it, so JSON injection cannot forge them.
    """
    digest = F.hex(F.xxhash64(body))
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        make_schema(
            items=ArrayType(StructType([*schema, *make_schema(_seal=TEXT)])), fault=TEXT
        ),
        STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        opening, value, closing = (F.get(parsed["items"], index) for index in range(3))
        sentinels_match = (opening["_seal"] == closing["_seal"]) & (
            closing["_seal"] == digest
        )
        return F.when(sentinels_match & parsed["fault"].isNull(), value)

    # Bind the result to a lambda variable via a one-element array, so the body is parsed only once.
    return F.transform(F.array(envelope), unwrap_envelope)[0]


def parse_page_results(body: Column, record_type: DataType) -> Column:
    """Parse a page's ``results`` as an array of ``record_type``, or return null if unreadable.

    A type mismatch in one element does not discard the other records. Only in that case is the page
    reparsed element by element, with nulls for values that do not match the schema.
    """

    def parse_results_as(element_type: DataType) -> Column:
        return parse_strict_json_object(
            body, make_schema(results=ArrayType(element_type))
        )["results"]

    fallback = F.transform(
        parse_results_as(TEXT),
        lambda text: F.from_json(text, record_type, STRICT_JSON_OPTIONS),
    )
    return F.coalesce(parse_results_as(record_type), fallback)


def result_count(body: Column) -> Column:
    """Count a page's ``results`` without materializing the records; null if unreadable."""
    return F.array_size(parse_page_results(body, StructType())).cast("bigint")
