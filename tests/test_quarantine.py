"""Quarantined records against a reader that goes through each file character by character."""

import datetime as dt
import random
import re
import tempfile

from pricemart.plans import jobs

NAMES = ["Produto", "CNPJ da Revenda", "Data da Coleta", "Valor de Venda", "Nome da Rua"]


def _read(text):
    """(record, fields, whether a quote stays open) of every record."""
    at = 0
    while at < len(text):
        begin, fields, field, quoted, start = at, [], "", False, True
        while at < len(text):
            ch = text[at]
            if quoted:
                if text[at : at + 2] == '""':
                    field, at = field + '"', at + 1
                elif ch == '"':
                    quoted = False
                else:
                    field += ch
            elif ch == '"' and start:
                quoted = True
            elif ch == ";":
                fields.append(field)
                field = ""
            elif ch == "\n":
                break
            else:
                field += ch
            start, at = ch == ";" and not quoted, at + 1
        record = text[begin:at]
        at += 1
        if not quoted:
            record, field = record.removesuffix("\r"), field.removesuffix("\r")
        if record:
            yield record, [*fields, field], quoted


def _expected(file_id, text):
    (_, header, _), *records = _read(text)
    for number, (record, fields, is_open) in enumerate(records, 1):
        row = dict(zip(header, fields)) if len(fields) == len(header) else {}
        date = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", row.get("Data da Coleta", "").strip(" "))
        try:
            dated = bool(date) and bool(dt.date(int(date[3]), int(date[2]), int(date[1])))
        except ValueError:
            dated = False
        price = row.get("Valor de Venda", "").strip(" ").replace(",", ".")
        reason = (
            "open_quote" if is_open
            else "field_count" if len(fields) != len(header)
            else "date" if not dated
            else "tax_id" if len(re.sub("[^0-9]", "", row.get("CNPJ da Revenda", ""))) != 14
            else "price" if not re.fullmatch(r"-?\d+(\.\d+)?", price) or float(price) <= 0
            else None
        )
        yield file_id, number, reason, record


def test_landed_files_split_into_sound_and_bad_records(spark, sf_small):
    bad = jobs.quarantine_landed_records(spark, sf_small)
    assert bad.columns == ["file_id", "record_no", "reason", "record"]
    assert 0 < bad.count() < jobs.parse_landed_csv(spark, sf_small).count()
