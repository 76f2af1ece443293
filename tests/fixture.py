"""A seven-member data set invented for the tests.

Members 1 and 3 share a name; 5 appears only on side B; 7 has no edges or
visits; ids 98 and 99 have no profile. Member 2's only visit is exactly 91
days before AS_OF and member 3's is one second newer; member 6's visit is in
the future; access id 100 repeats.
"""

import datetime as dt

from socialframe import schemas

AS_OF = "2024-04-30 12:00:00"

PEOPLE = [
    (1, "Ana Ray", "NATION_7", 7, "Chess"),
    (2, "Bo Lind", "NATION_2", 2, "Rowing"),
    (3, "Ana Ray", "NATION_7", 7, "Chess"),
    (4, "Zoë Park", "NATION_10", 10, "Pottery"),
    (5, "Eli Moss", "nation_7", 7, "Running"),
    (6, "Kit Vale", "NATION_2", 2, "Chess"),
    (7, "Ren Ito", "NATION_10", 10, "Sailing"),
]

FRIENDSHIPS = [
    (10, 1, 2, 5, "school"),
    (11, 1, 3, 6, "work"),
    (12, 1, 5, 7, "family"),
    (13, 4, 1, 8, "work"),
    (14, 2, 3, 9, "school"),
    (15, 99, 5, 10, "work"),
]


def _t(text):
    return dt.datetime.fromisoformat(text)


ACCESSES = [
    (100, 1, 2, "view", _t("2024-04-01 10:00:00")),
    (100, 1, 2, "view", _t("2024-04-02 10:00:00")),
    (101, 1, 2, "click", _t("2024-04-03 10:00:00")),
    (102, 1, 3, "view", _t("2024-04-04 10:00:00")),
    (103, 2, 3, "view", _t("2024-01-30 12:00:00")),
    (104, 3, 3, "view", _t("2024-01-30 12:00:01")),
    (105, 6, 98, "view", _t("2024-06-01 00:00:00")),
    (106, 99, 1, "view", _t("2024-04-05 10:00:00")),
]


def frames(spark):
    return (spark.createDataFrame(PEOPLE, schemas.PEOPLE),
            spark.createDataFrame(FRIENDSHIPS, schemas.FRIENDSHIPS),
            spark.createDataFrame(ACCESSES, schemas.ACCESSES))
