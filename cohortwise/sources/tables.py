"""Input table readers. Each table is a ``<name>.parquet`` file or directory in a single data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from cohortwise.limits import FILES_PER_BATCH
from cohortwise.session import apply_plan_settings

STUDENT_RECORD = """school string, sex string, age int, address string, famsize string,
    pstatus string, medu int, fedu int, mjob string, fjob string, reason string, guardian string,
    traveltime int, studytime int, failures int, schoolsup string, famsup string, paid string,
    activities string, nursery string, higher string, internet string, romantic string, famrel int,
    freetime int, goout int, dalc int, walc int, health int, absences int, g1 int, g2 int, g3 int"""

# Tables with a fixed schema. Student record tables use their stored schema, including any extra columns.
SCHEMAS = {
    "student_updates": """update_id bigint, student_id bigint, changed_at timestamp_ntz,
        received_at timestamp_ntz, withdrawn boolean, school string, studytime string,
        absences string, g1 string, g2 string, g3 string, remark string""",
    "student_facts": """fact_id bigint, student_id bigint, concept string, degree double,
        observed_at timestamp_ntz""",
    "advice_requests": "request_id bigint, student_id bigint, requested_at timestamp_ntz",
    "roster_files": "file_id bigint, file_name string, received_at timestamp_ntz",
    "roster_lines": "file_id bigint, byte_offset bigint, line_text string",
    "fuzzy_sets": "set_name string, input_name string, shape string, a double, b double, c double",
    "advice_rules": """rule_no bigint, rule_base string, rule_id string, description string,
        premise string, conclusion string, cf double, conclusion_type string""",
    "concepts": "concept string, parent string, relation string",
}
STREAM_SCHEMAS = {
    **SCHEMAS,
    "new_students": f"student_id bigint, {STUDENT_RECORD}, enrolled_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = apply_plan_settings(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash of the table's file paths, sizes and modification times, without opening the files."""
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return files_df.selectExpr(
        "coalesce(hex(bit_xor(xxhash64(path, length, modificationTime))), '0')"
    ).first()[0]


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, oldest files first."""
    # The file stream source treats a plain path as a directory; a glob also matches a single file.
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(data_dir))
    reader = apply_plan_settings(spark).readStream.schema(STREAM_SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH.get(spark))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))
