"""Request files: headerless CSV lines and ``{"request": ...}`` JSON lines.

Files are handled as rows of ``(file_name, line_no, line)``; a file's suffix
picks its format.  Parsing is done with column expressions, so a bad line
never stops a batch: it is set aside with a reason while the rest is decided.

CSV: exactly 11 fields split on ``", "`` (no quoting): first name, last name,
birth (ISO instant), SSN, zip, credit score, income, amount, start (ISO
instant), months, loan-to-value.  There is no place for a spouse or a
bankruptcy, and an empty field is a null.
JSON: ``{"request": {"borrower": {...}, "loanRequest": Loan, "loan": Loan}}``
with the SSN in parts and dates as epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulelake.functions.features import ssn_parts
from rulelake.operators.numbering import number_rows
from rulelake.sources.decisions_io import REQUEST, request_record
from rulelake.sources.schemas import BANKRUPTCY, SPOUSE
from rulelake.sources.tables import stored

SUPPORTED_SUFFIXES = (".csv", ".json")

CSV_FIELDS = ["first_name", "last_name", "birth", "ssn", "zip_code", "credit_score", "yearly_income", "amount",
              "start", "months", "loan_to_value"]
INT_FIELDS = ["credit_score", "yearly_income", "amount", "months"]
TEXT_FIELDS = ["first_name", "last_name", "ssn", "zip_code"]

JSON_REQUEST = T.StructType([T.StructField("request", REQUEST)])

REQUEST_COLUMNS = ["first_name", "last_name", "birth_date", "ssn", "zip_code", "credit_score", "yearly_income",
                   "amount", "start_date", "months", "loan_to_value"]

REQUESTS_PER_FILE = 100_000


def file_format(file_name: Column) -> Column:
    """``csv``, ``json`` or null (unsupported) from the file suffix."""
    lowered = F.lower(file_name)
    return F.when(lowered.endswith(".csv"), F.lit("csv")).when(lowered.endswith(".json"), F.lit("json"))


def _instant(text: Column) -> Column:
    return F.nullif(text, F.lit("")).try_cast("timestamp")


def _parse_csv(line: Column, parts: Column, nulls: bool) -> tuple[Column, Column]:
    """(request struct, failure reason) of a CSV line and its fields; with ``nulls`` every field may be empty."""
    fields = {name: parts[i] for i, name in enumerate(CSV_FIELDS)}
    ints = {n: fields[n].try_cast("int") for n in INT_FIELDS}
    ltv = fields["loan_to_value"].try_cast("double")
    birth = _instant(fields["birth"])
    start = _instant(fields["start"])

    def bad(value: Column, name: str) -> Column:
        return value.isNull() & (fields[name] != "") if nulls else value.isNull()

    bad_ints = F.filter(F.array(*[F.when(bad(ints[n], n), F.lit(n)) for n in INT_FIELDS]), lambda x: x.isNotNull())
    reason = (F.when(F.trim(line) == "", F.lit("blank line"))
              .when(F.size(parts) != 11, F.concat(F.lit("expected 11 fields, found "), F.size(parts).cast("string")))
              .when(F.size(bad_ints) > 0, F.concat(F.lit("not an integer: "), F.array_join(bad_ints, ", ")))
              .when(bad(ltv, "loan_to_value"), F.lit("not a number: loan_to_value"))
              .when(bad(birth, "birth"), F.lit("not an instant: birth"))
              .when(bad(start, "start"), F.lit("not an instant: start")))
    request = F.struct(
        fields["first_name"].alias("first_name"), fields["last_name"].alias("last_name"),
        F.to_date(birth).alias("birth_date"), fields["ssn"].alias("ssn"), fields["zip_code"].alias("zip_code"),
        ints["credit_score"].alias("credit_score"), ints["yearly_income"].alias("yearly_income"),
        ints["amount"].alias("amount"), start.alias("start_date"), ints["months"].alias("months"),
        ltv.alias("loan_to_value"), ssn_parts(F.nullif(fields["ssn"], F.lit(""))).alias("ssn_parts"),
        F.lit(None).cast(BANKRUPTCY).alias("bankruptcy"), F.lit(None).cast(SPOUSE).alias("spouse"))
    return request, reason


def _parse_json(line: Column, parsed: Column) -> tuple[Column, Column]:
    """(request struct, failure reason) of a JSON line and its record."""
    b = parsed["borrower"]
    loan = F.coalesce(parsed["loanRequest"], parsed["loan"])
    reason = (F.when(F.trim(line) == "", F.lit("blank line"))
              .when(parsed.isNull(), F.lit("not a request JSON line"))
              .when(b.isNull(), F.lit("no borrower"))
              .when(loan.isNull(), F.lit("no loan")))

    def parts(ssn: Column) -> Column:
        return F.when(ssn.isNotNull(), F.struct(ssn["areaNumber"].alias("area"), ssn["groupCode"].alias("group"),
                                                ssn["serialNumber"].alias("serial")))

    def text(ssn: Column) -> Column:
        joined = F.concat_ws("-", ssn["areaNumber"], ssn["groupCode"], ssn["serialNumber"])
        return F.when(ssn.isNotNull(), F.coalesce(ssn["text"], joined))

    bankruptcy, spouse = b["latestBankruptcy"], b["spouse"]
    request = F.struct(
        b["firstName"].alias("first_name"), b["lastName"].alias("last_name"),
        F.to_date(F.timestamp_millis(b["birth"])).alias("birth_date"), text(b["ssn"]).alias("ssn"),
        b["zipCode"].alias("zip_code"), b["creditScore"].alias("credit_score"),
        b["yearlyIncome"].alias("yearly_income"), loan["amount"].alias("amount"),
        F.timestamp_millis(loan["startDate"]).alias("start_date"),
        loan["numberOfMonthlyPayments"].alias("months"), loan["loanToValue"].alias("loan_to_value"),
        parts(b["ssn"]).alias("ssn_parts"),
        F.when(bankruptcy.isNotNull(), F.struct(
            F.to_date(F.timestamp_millis(bankruptcy["date"])).alias("filed_on"), bankruptcy["chapter"].alias("chapter"),
            bankruptcy["reason"].alias("reason"))).alias("bankruptcy"),
        F.when(spouse.isNotNull(), F.struct(
            spouse["firstName"].alias("first_name"), spouse["lastName"].alias("last_name"), text(spouse["ssn"]).alias("ssn"),
            spouse["yearlyIncome"].alias("yearly_income"), spouse["creditScore"].alias("credit_score"))).alias("spouse"))
    return request, reason


def parse_request_lines(lines: DataFrame, nulls: bool = False) -> DataFrame:
    """Every line of a supported file with ``format``, ``request`` (null when
    unreadable) and ``reason`` (null when readable).  Lines of files with
    other suffixes are not returned; see :func:`rejected_files`.

    A ``format`` column in ``lines`` takes precedence over the file's suffix.
    CSV numbers and dates may be missing only with ``nulls``.
    """
    fmt = F.col("format") if "format" in lines.columns else file_format(F.col("file_name"))
    csv_req, csv_reason = _parse_csv(F.col("line"), F.col("_fields"), nulls)
    json_req, json_reason = _parse_json(F.col("line"), F.col("_record"))
    is_csv = F.col("format") == "csv"
    reason = F.when(F.col("line").isNull(), F.lit("blank line")).otherwise(F.when(is_csv, csv_reason).otherwise(json_reason))
    # As columns of their own, the fields and the record of a line are read once and not again for each value.
    return (lines.withColumn("format", fmt).where(F.col("format").isNotNull())
            .withColumns({"_fields": F.when(is_csv, F.split("line", ", ", -1)),
                          "_record": F.when(~is_csv, F.from_json("line", JSON_REQUEST)["request"])})
            .withColumn("reason", reason)
            .withColumn("request", F.when(F.col("reason").isNull(), F.when(is_csv, csv_req).otherwise(json_req)))
            .drop("_fields", "_record"))


def readable(parsed: DataFrame) -> DataFrame:
    """The readable ones of parsed lines as flat request rows keyed by ``file_name, line_no``."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *[f"request.{c}" for c in REQUEST_COLUMNS])


def split_failures(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: readable request rows, and unreadable lines with their reason."""
    parsed = parse_request_lines(lines)
    return readable(parsed), parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files whose suffix is not supported, one row each."""
    return (lines.where(file_format(F.col("file_name")).isNull()).select("file_name").distinct()
            .withColumn("reason", F.lit("unsupported file suffix")))


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` rows of the text files under ``path``, however large a file is.

    A line ends at a line feed, a carriage return or both together. Spark cuts
    large files into blocks that are read side by side; a line's number is its
    place in its block plus the lines of all blocks before it. The lines are
    stored once, because another read might cut the files elsewhere.
    """
    lines = stored(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "request-lines")
    # The lines of a block were read one after another, so their places have no gaps.
    numbered = number_rows(lines, "file_name", F.col("block"), "before")
    return numbered.select("file_name", (F.col("before") + 1).alias("line_no"), "line")


def typed_requests(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``readable`` and the fields of their requests, null where a line is not readable.

    Names are trimmed. Empty text is null in CSV, which has no other way to
    write a null, and stays empty in JSON.
    """
    request, ssn = F.col("request"), F.col("request.ssn_parts")

    def text(value: Column) -> Column:
        return F.when(F.col("format") == "csv", F.nullif(value, F.lit(""))).otherwise(value)

    return parsed.select(
        *[c for c in parsed.columns if c not in ("request", "reason", "line")], F.col("reason").isNull().alias("readable"),
        text(F.trim(request["first_name"])).alias("first_name"), text(F.trim(request["last_name"])).alias("last_name"),
        request["birth_date"].alias("birth_date"),
        *[ssn[part].alias(f"ssn_{part}") for part in ("area", "group", "serial")], text(request["zip_code"]).alias("zip_code"),
        *[request[c].alias(c) for c in ("credit_score", "yearly_income", "amount", "start_date", "months", "loan_to_value")],
        request["bankruptcy"]["filed_on"].alias("bankruptcy_filed_on"), request["spouse"]["yearly_income"].alias("spouse_income"))


def split_for_csv(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fit, unfit)``: CSV has no quoting, so it cannot hold text with a comma or a line break."""
    broken = F.lit(False)
    for name in TEXT_FIELDS:
        broken = broken | F.coalesce(F.col(name).rlike("[,\r\n]"), F.lit(False))
    return requests.where(~broken), requests.where(broken)


def request_csv_lines(requests: DataFrame) -> DataFrame:
    """Requests as headerless CSV text (field 10 holds months)."""
    def instant(name: str) -> Column:
        return F.concat(F.translate(F.col(name).cast("timestamp").cast("string"), " ", "T"), F.lit("Z"))

    values = {name: F.col(name).cast("string") for name in CSV_FIELDS if name not in ("birth", "start")}
    values |= {"birth": instant("birth_date"), "start": instant("start_date")}
    return requests.select(F.concat_ws(", ", *[F.coalesce(values[name], F.lit("")) for name in CSV_FIELDS]).alias("value"))


def request_json_lines(requests: DataFrame) -> DataFrame:
    """Requests as ``{"request": ...}`` JSON text, the loan under both keys and nulls written."""
    request = request_record(F.col, set(requests.columns))
    return requests.select(F.to_json(F.struct(request.alias("request")), {"ignoreNullFields": "false"}).alias("value"))


def write_requests(requests: DataFrame, path: str, fmt: str = "csv", per_file: int = REQUESTS_PER_FILE,
                   mode: str = "errorifexists") -> DataFrame:
    """Write a request set as CSV or JSON lines, in one file for each ``per_file`` requests and at least one.

    Returns the requests that the format cannot hold; they are not written.
    ``mode="overwrite"`` replaces earlier output at ``path``.
    """
    fit, unfit = split_for_csv(requests) if fmt == "csv" else (requests, requests.limit(0))
    lines = request_csv_lines(fit) if fmt == "csv" else request_json_lines(fit)
    lines.repartition(max(1, fit.count() // per_file)).write.mode(mode).text(path)
    return unfit


def read_requests(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Requests written by :func:`write_requests` as typed rows; see :func:`typed_requests`."""
    lines = spark.read.text(path).select(F.lit(fmt).alias("format"), F.col("value").alias("line"))
    return typed_requests(parse_request_lines(lines, nulls=True)).where("readable")
