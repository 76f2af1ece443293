"""Declared schemas of the tables; nothing is inferred."""

from pyspark.sql import types as T

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("hobby", T.StringType()),
])

FRIENDSHIPS = T.StructType([
    T.StructField("rel_id", T.LongType()),
    T.StructField("person_a", T.LongType()),
    T.StructField("person_b", T.LongType()),
    T.StructField("friendship_date", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

ACCESSES = T.StructType([
    T.StructField("access_id", T.LongType()),
    T.StructField("by_who", T.LongType()),
    T.StructField("what_page", T.LongType()),
    T.StructField("access_type", T.StringType()),
    T.StructField("access_time", T.TimestampNTZType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_code", T.IntegerType()),
    T.StructField("nationality", T.StringType()),
])

HOBBIES = T.StructType([
    T.StructField("hobby", T.StringType()),
    T.StructField("category", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BY_NAME = {
    "people": PEOPLE,
    "friendships": FRIENDSHIPS,
    "accesses": ACCESSES,
    "countries": COUNTRIES,
    "hobbies": HOBBIES,
    "landing_lines": LANDING_LINES,
}

# Header line of each raw feed, as the files spell it (spaces after commas
# are optional and case is ignored when matching).
FEED_HEADERS = {
    "people": "ID,Name,Nationality,Country Code,Hobby",
    "friendships": "FriendRel,PersonA_ID,PersonB_ID,DateOfFriendship,Desc",
    "accesses": "AccessId,ByWho,WhatPage,TypeOfAccess,AccessTime",
}
