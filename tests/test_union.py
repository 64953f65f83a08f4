"""Tests for unions of DataFrames with different nested schemas."""

from firmlake.operators.union import union_merge_schemas


def test_union_matches_fields_by_name_and_widens_conflicting_types(spark):
    old_df = spark.createDataFrame(
        [(1, (7, [(1, "a"), None], 1, ("x",))), (2, None)],
        "id int, doc struct<zip:long, codes:array<struct<rank:int, code:string>>, size:long,"
        " place:struct<name:string>>",
    )
    new_df = spark.createDataFrame(
        [((True, "y", 1.5, [("b", 2, "s")], "007"), 3), ((None,) * 5, 4)],
        "doc struct<listed:boolean, place:string, size:double,"
        " codes:array<struct<code:string, rank:long, scheme:string>>, zip:string>, id long",
    )

    merged_df = union_merge_schemas(old_df, new_df)

    assert merged_df.schema.simpleString() == (
        "struct<id:bigint,doc:struct<zip:string,"
        "codes:array<struct<rank:bigint,code:string,scheme:string>>,"
        "size:double,place:string,listed:boolean>>"
    )
    assert merged_df.orderBy("id").collect() == [
        (1, ("7", [(1, "a", None), None], 1.0, '{"name":"x"}', None)),
        (2, None),
        (3, ("007", [(2, "b", "s")], 1.5, "y", True)),
        (4, (None,) * 5),
    ]
