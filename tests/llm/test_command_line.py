from ledgercheck.llm.__main__ import main
from ledgercheck.llm.token_files import read_token_files
from tests.compare import sorted_column_values
from tests.llm.samples import write_corpus


def test_job_writes_result_and_token_files_to_output(
    spark, documents, tmp_path, output
):
    source = write_corpus(tmp_path, documents=documents(["one", "two words"]))
    main(["bit_packed_tokens", "--source", source, "--output", output])
    assert sorted_column_values(spark.read.parquet(f"{output}/result"), "n_tokens") == [
        2,
        3,
    ]
    assert sorted_column_values(
        read_token_files(spark, f"{output}/files"), "start"
    ) == [0, 2]
