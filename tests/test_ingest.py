"""Ingest scenarios over landed files built in the test, in fresh folders."""

import datetime as dt
import hashlib
import io
import tempfile
import zipfile

import pytest
from pricemart.sources import landing as L

HEADER = ["Regiao - Sigla", "Estado - Sigla", "Municipio", "Revenda", "CNPJ da Revenda", "Nome da Rua",
          "Numero Rua", "Bairro", "Cep", "Produto", "Data da Coleta", "Valor de Venda", "Valor de Compra",
          "Unidade de Medida", "Bandeira"]

# Invented survey lines for the test.
LINE_A = ["SE", "SP", "ÁGUAS  claras", "Posto Um", "11.111.111/0001-11", 'Rua "A"; fundos', "10", "Centro",
          "01000-000", "GASOLINA", "01/02/2024", "5,89", "", "R$/litro", "ALFA"]
LINE_B = ["S", "PR", "CURITIBA", "Posto Dois", "22222222000122", "Rua B", "", "Batel", "80000-000",
          "ETANOL", "2/2/2024", "3,99", "3,50", "R$ / litro", "BRANCA"]


def _csv(header, lines, encoding="utf-8", bom=False, crlf=False):
    def cell(v):
        return '"' + v.replace('"', '""') + '"' if (";" in v or '"' in v) else v
    end = "\r\n" if crlf else "\n"
    text = end.join(";".join(cell(v) for v in row) for row in [header] + lines) + end
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


T0 = dt.datetime(2024, 3, 1, 5, 0)


def _landed(spark, files):
    rows = [(i + 1, mode, name, T0 + dt.timedelta(minutes=i), content) for i, (mode, name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, mode string, file_name string, landed_at timestamp_ntz, content binary")


def test_extract_fingerprint_encoding_and_headers(spark):
    latin = _csv(list(reversed(HEADER)), [list(reversed(LINE_A))], encoding="latin-1", crlf=True)
    utf = _csv(HEADER, [LINE_A, LINE_B], bom=True)
    archive = _zip([("LEIA-ME.txt", b"readme"), ("dados.CSV", utf), ("copia.csv", b"x")])
    landed = _landed(spark, [("real", "a.csv", latin), ("real", "b.zip", archive), ("real", "c.zip", _zip([("x.txt", b"1")]))])
    got = {r.file_id: r for r in L.inspect(L.extract_csv(landed)).collect()}
    assert got[1].sha256 == hashlib.sha256(latin).hexdigest()
    assert got[2].sha256 == hashlib.sha256(utf).hexdigest() and got[2].csv_name == "b.csv" and got[2].csv_members == 2
    assert got[3].csv_name is None and got[3].sha256 is None and got[3].encoding is None
    assert (got[1].encoding, got[1].has_bom, got[1].line_ending) == ("ISO-8859-1", False, "CRLF")
    assert (got[2].encoding, got[2].has_bom, got[2].line_ending) == ("UTF-8", True, "LF")
    assert got[1].headers == list(reversed(HEADER))
    checks = {r.file_id: r for r in L.header_check(L.inspect(L.extract_csv(landed))).collect()}
    assert checks[1].missing == ["Complemento"] and checks[1].same_order is False and checks[1].unknown == []
    assert checks[2].same_order is True


def test_parse_binds_by_name_and_keeps_text(spark):
    latin = _csv(list(reversed(HEADER)) + ["Extra"], [list(reversed(LINE_A)) + ["z"]], encoding="latin-1", crlf=True)
    landed = _landed(spark, [("real", "a.csv", latin), ("real", "b.csv", _csv(HEADER, [LINE_B]))])
    rows = {r.csv_name: r for r in L.parse_rows(L.extract_csv(landed)).collect()}
    a = rows["a.csv"]
    assert a.city == "ÁGUAS  claras" and a.street == 'Rua "A"; fundos' and a.purchase_price is None
    assert a.complement is None and a.tax_id == "11.111.111/0001-11"
    assert rows["b.csv"].street_number is None and rows["b.csv"].purchase_price == "3,50"


def test_whole_file_is_read_whatever_its_header_and_quotes(spark):
    # Made-up files: an accent across byte 65,536, a header beyond it, line breaks in quotes.
    plain = _csv(HEADER, [LINE_A, LINE_B])
    accents = plain + "É".encode() * 70_000 + b"\n"
    wide = _csv(["filler" * 12_000, *HEADER], [["", *LINE_A], ["", *LINE_B]])
    broken = list(LINE_A)
    broken[5] = 'Rua "A"\nfundos; casa'
    quoted = _csv(HEADER, [broken, LINE_B])
    landed = _landed(spark, [("real", "a.csv", accents), ("real", "b.csv", wide), ("real", "c.csv", quoted)])
    rows = L.parse_rows(L.extract_csv(landed)).collect()
    streets = {n: [r.street for r in rows if r.csv_name == n] for n in ("a.csv", "b.csv", "c.csv")}
    assert streets["a.csv"][:2] == [LINE_A[5], LINE_B[5]] and len(streets["a.csv"]) == 3
    assert streets["b.csv"] == [LINE_A[5], LINE_B[5]]
    assert sorted(streets["c.csv"]) == sorted([broken[5], LINE_B[5]])
    assert [r.brand for r in rows if r.csv_name == "b.csv"] == ["ALFA", "BRANCA"]
