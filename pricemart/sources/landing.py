"""Landed files: from raw bytes to the CSV text of each file, its fingerprint,
encoding, header and parsed rows.

A landed file is one row (`file_id, mode, file_name, landed_at, content`).
Only archives need Python: a pandas function on the executors opens each ZIP
with the standard library and returns its first CSV member. Hashing,
encoding checks, decoding, line splitting and CSV field parsing are all
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.tables import RAW_COLUMNS

# Header names of the survey's CSV files, in publication order, paired with
# the column each fills.
KNOWN_HEADERS = [
    ("Regiao - Sigla", "region_code"),
    ("Estado - Sigla", "state"),
    ("Municipio", "city"),
    ("Revenda", "station_name"),
    ("CNPJ da Revenda", "tax_id"),
    ("Nome da Rua", "street"),
    ("Numero Rua", "street_number"),
    ("Complemento", "complement"),
    ("Bairro", "district"),
    ("Cep", "postcode"),
    ("Produto", "product"),
    ("Data da Coleta", "observed_on"),
    ("Valor de Venda", "sale_price"),
    ("Valor de Compra", "purchase_price"),
    ("Unidade de Medida", "unit"),
    ("Bandeira", "brand"),
]
assert [c for _, c in KNOWN_HEADERS] == RAW_COLUMNS

# CSV dialect of the survey files.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}

# One CSV record: fields that are quoted, line breaks included, or plain.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^;\n]*+|[^;\n]*+)'
RECORD = rf"(?=[^\n]){_FIELD}(?:;{_FIELD})*+"

# Successive lines of a landed file that one task parses together.
RUN_LINES = 5_000

EXTRACTED_SCHEMA = (
    "file_id bigint, mode string, file_name string, landed_at timestamp_ntz, "
    "csv_name string, csv_members bigint, csv binary"
)


def is_archive(file_name: Column) -> Column:
    return F.lower(file_name).endswith(".zip")


def _archive_reader():
    """The pandas function that opens archives on the executors.

    Built inside a factory, with its imports inside, so Spark ships it by
    value and executors need only the standard library and pandas.
    """

    def first_csv_member(batches):
        import io
        import zipfile

        import pandas as pd

        for batch in batches:
            for row in batch.itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
                    # First member ending in .csv (any case), in archive order.
                    members = [m for m in archive.infolist() if m.filename.lower().endswith(".csv")]
                    csv = archive.read(members[0]) if members else None
                stem = row.file_name[: row.file_name.rfind(".")]
                yield pd.DataFrame(
                    {
                        "file_id": [row.file_id],
                        "mode": [row.mode],
                        "file_name": [row.file_name],
                        "landed_at": [row.landed_at],
                        "csv_name": [stem + ".csv" if csv is not None else None],
                        "csv_members": [len(members)],
                        "csv": [csv],
                    }
                )

    return first_csv_member


def extract_csv(landed: DataFrame) -> DataFrame:
    """Each landed file with the CSV it carries: the file itself, or for a ZIP
    its first `.csv` member named after the archive. A ZIP without one has a
    NULL csv and csv_name."""
    cols = ["file_id", "mode", "file_name", "landed_at", "content"]
    plain = landed.where(~is_archive(F.col("file_name"))).select(
        "file_id",
        "mode",
        "file_name",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.col("file_name").alias("csv_name"),
        F.lit(1).cast("bigint").alias("csv_members"),
        F.col("content").alias("csv"),
    )
    archives = landed.where(is_archive(F.col("file_name"))).select(*cols).mapInPandas(_archive_reader(), EXTRACTED_SCHEMA)
    return plain.unionByName(archives)


def with_fingerprint(extracted: DataFrame) -> DataFrame:
    """Add the lower-case hex SHA-256 of each CSV's bytes."""
    return extracted.withColumn("sha256", F.sha2(F.col("csv"), 256))


def encoding_of(csv: Column) -> Column:
    """'UTF-8' when every byte sequence is valid UTF-8 (a BOM included), else 'ISO-8859-1'."""
    return F.when(csv.isNull(), F.lit(None)).when(
        F.is_valid_utf8(csv.cast("string")), F.lit("UTF-8")
    ).otherwise(F.lit("ISO-8859-1"))


def has_bom(csv: Column) -> Column:
    return F.when(csv.isNotNull(), F.substring(csv, 1, 3) == F.unhex(F.lit("EFBBBF")))


def _first_line_end(csv: Column) -> Column:
    """Position of the first LF byte, 0 without one. Bytes are read as Latin-1,
    where each is one character."""
    return F.instr(F.decode(csv, "ISO-8859-1"), "\n")


def line_ending(csv: Column) -> Column:
    lf = _first_line_end(csv)
    crlf = (lf > 1) & (F.substring(csv, lf - 1, F.lit(1)) == F.lit(b"\r"))
    return F.when(csv.isNotNull(), F.when(crlf, F.lit("CRLF")).otherwise(F.lit("LF")))


def decode_text(csv: Column, encoding: Column) -> Column:
    """The CSV as text in its detected encoding, byte-order mark dropped."""
    text = F.when(encoding == "UTF-8", F.decode(csv, "UTF-8")).otherwise(F.decode(csv, "ISO-8859-1"))
    return F.regexp_replace(text, r"^\uFEFF", "")


def header_names(csv: Column, encoding: Column) -> Column:
    """The header row's names in file order (surrounding quotes removed)."""
    lf = _first_line_end(csv)
    line = F.substring(csv, F.lit(1), F.when(lf > 0, lf - 1).otherwise(F.octet_length(csv)))
    first = F.regexp_replace(decode_text(line, encoding), "\r$", "")
    return F.transform(F.split(first, ";"), lambda x: F.regexp_replace(x, '^"(.*)"$', "$1"))


def inspect(extracted: DataFrame) -> DataFrame:
    """Fingerprint, encoding, BOM, line ending and header of every landed CSV."""
    csv = F.col("csv")
    enc = encoding_of(csv)
    return with_fingerprint(extracted).select(
        "file_id",
        "mode",
        "file_name",
        "landed_at",
        "csv_name",
        "csv_members",
        "sha256",
        enc.alias("encoding"),
        has_bom(csv).alias("has_bom"),
        line_ending(csv).alias("line_ending"),
        F.when(csv.isNotNull(), header_names(csv, enc)).alias("headers"),
    )


def header_check(inspected: DataFrame) -> DataFrame:
    """Missing, unknown and out-of-order known headers of each landed CSV."""
    known = [h for h, _ in KNOWN_HEADERS]
    known_arr = F.array(*[F.lit(h) for h in known])
    headers = F.col("headers")
    missing = F.filter(known_arr, lambda k: ~F.array_contains(headers, k))
    unknown = F.filter(headers, lambda h: ~F.array_contains(known_arr, h))
    present_in_file_order = F.filter(headers, lambda h: F.array_contains(known_arr, h))
    present_in_known_order = F.filter(known_arr, lambda k: F.array_contains(headers, k))
    return inspected.where(F.col("csv_name").isNotNull()).select(
        "file_id",
        headers.alias("headers"),
        missing.alias("missing"),
        unknown.alias("unknown"),
        (F.array_distinct(present_in_file_order) == present_in_known_order).alias("same_order"),
    )


def split_records(text: Column) -> Column:
    """The records of a CSV text, header first. A line break between quotes
    belongs to its field; texts without quotes are cut at line breaks."""
    return F.when(text.contains('"'), F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))).otherwise(F.split(text, "\n"))


def with_header_positions(extracted: DataFrame) -> DataFrame:
    """Files that have a CSV, with its encoding, header names and the place of
    each known header, from 1 (0: absent)."""
    files = extracted.where(F.col("csv").isNotNull()).withColumn("__enc", encoding_of(F.col("csv")))
    files = files.withColumn("__headers", header_names(F.col("csv"), F.col("__enc")))
    return files.select("*", *[F.array_position(F.col("__headers"), h).alias(f"__pos_{c}") for h, c in KNOWN_HEADERS])


def needed_width(files: DataFrame) -> int:
    """How many fields of a record hold known columns, in any of the files."""
    return files.select(F.max(F.greatest(*[F.col(f"__pos_{c}") for _, c in KNOWN_HEADERS]))).first()[0] or 1


def bind_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add the raw columns of each record in `__line`, by header position."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = lines.withColumn("__f", F.from_csv(F.col("__line"), schema, CSV_OPTIONS))
    fields = F.array(*[F.col(f"__f.f{i}") for i in range(width)])
    return parsed.select("*", *[F.when(F.col(f"__pos_{c}") > 0, F.get(fields, F.col(f"__pos_{c}") - 1)).alias(c) for c in RAW_COLUMNS])


def parse_rows(extracted: DataFrame, width: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per CSV data record of every extracted file, fields bound by
    header name, absent columns and empty fields NULL, text kept verbatim.

    Lines end at LF or CR LF; blank lines carry no data. The task that holds a
    file only splits it into lines; runs of them are then dealt out, so that
    all tasks share in parsing a large file. `width` is the
    number of fields parsed per line (by default the widest header needed).
    File-level columns named in `carry` are repeated on every row.
    """
    files = with_header_positions(extracted)
    if width is None:
        width = needed_width(files)
    lines = files.withColumn("__text", decode_text(F.col("csv"), F.col("__enc"))).select(
        "file_id",
        "csv_name",
        *carry,
        *[f"__pos_{c}" for _, c in KNOWN_HEADERS],
        F.posexplode(split_records(F.col("__text"))).alias("__line_no", "__line"),
    )
    lines = lines.withColumn("__line", F.regexp_replace("__line", "\r$", "")).where(
        (F.col("__line_no") > 0) & (F.col("__line") != "")
    )
    lines = lines.repartition("file_id", F.floor(F.col("__line_no") / RUN_LINES))
    return bind_fields(lines, width).select("file_id", "csv_name", *RAW_COLUMNS, *carry)
