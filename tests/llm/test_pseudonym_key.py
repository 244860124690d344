"""The key of the pseudonyms comes from the session."""

from cabflow.llm import queries


def test_the_session_names_the_key(spark, scratch):
    # Made-up card number and date.
    spark.createDataFrame([(1, "card 4111 1111 1111 1111 end"), (2, "again 4111 1111 1111 1111")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")

    def run(key=None):
        if key:
            spark.conf.set(queries.PSEUDONYM_KEY, key)
        try:
            return {r.doc_id: r.text.split(" ", 1)[1] for r in queries.pseudonymized_documents(spark, scratch).collect()}
        finally:
            spark.conf.unset(queries.PSEUDONYM_KEY)

    first, other = run("one"), run("two")
    assert first == run("one") and first != other and run() != run()
    assert first[1] == f"{first[2]} end" and "4111 1111 1111 1111" not in first[2]
