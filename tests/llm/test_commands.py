"""End-to-end tests for the text operator CLI, from arguments to output tables."""

import pytest

from tapewise.llm.commands import main
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, create_documents_df

# The email address is synthetic test data.
TEXTS = [
    generate_prose(0, 90),
    generate_prose(0, 90),
    "jo@example.org\nReleased under the MIT License.",
]


@pytest.mark.parametrize(
    ("lines", "table", "column", "values"),
    [
        ("keep-good @/in @/out", "", "doc_id", [0, 1]),
        ("deduplicate @/in @/out --percent 90", "", "doc_id", [0, 2]),
        ("fingerprint @/in @/out", "fingerprints", "doc_id", [0, 1, 2]),
        (
            "redact personal-data @/in @/out",
            "",
            "startswith(text, '[EMAIL]')",
            [False, False, True],
        ),
        ("identify-language @/in @/in @/out", "", "lang_pred", ["en"] * 3),
        ("licenses @/in @/out", "", "license", [None, None, "MIT"]),
        ("mix @/in @/out s2=1", "", "doc_id", [2, 2, 2]),
        ("encode @/in @/ids; decode @/ids @/out", "", "decoded", TEXTS),
        ("write-records @/in @/out --end-id 50256", "index", "doc_id", [0, 1, 2]),
    ],
    ids=lambda value: (
        value.split()[0] if isinstance(value, str) and "@" in value else ""
    ),
)
def test_command_writes_expected_table(spark, tmp_path, lines, table, column, values):
    docs = create_documents_df(
        spark, [(doc_id, text, "en", f"s{doc_id}") for doc_id, text in enumerate(TEXTS)]
    )
    docs.withColumn("path", docs["source"]).write.parquet(f"{tmp_path}/in")
    for command in lines.split(";"):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{table}").selectExpr(column), zip(values)
    )
