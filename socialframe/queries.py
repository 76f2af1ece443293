"""Every analysis as a ready-to-run query over a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per table (``people.parquet``, ``accesses.parquet``, ...), and
returns the result DataFrame with the analysis's default parameters. Use the
functions in ``socialframe.plans`` directly to pass other parameters or
other DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from socialframe.plans import (
    activity, feeds, friends, generate, landing, member_report, members, quality, reports)
from socialframe.sources.tables import load

# Instant used by the recency analyses when none is given: the end of the
# log's regular span (the source jobs read the wall clock instead).
DEFAULT_AS_OF = activity.DEFAULT_AS_OF


def default_nationality(spark: SparkSession, data_dir: str) -> str:
    """The nationality filtered on by default: that of country code 1 in the countries table."""
    row = load(spark, data_dir).countries.where(F.col("country_code") == 1).select("nationality").first()
    return row[0] if row else ""


def people_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, hobby`` of every people row whose nationality equals the value exactly."""
    return members.people_by_nationality(load(spark, data_dir).people, default_nationality(spark, data_dir))


def dedupe_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``person_id``: its profile (see ``operators.profiles``)."""
    return members.dedupe_people(load(spark, data_dir).people)


def people_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per country code of their profile; a null code is its own group."""
    return members.people_per_country(load(spark, data_dir).people)


def people_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per nationality of their profile, spelled exactly as written."""
    return members.people_per_nationality(load(spark, data_dir).people)


def people_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that occur in more than one *differing* people row."""
    return members.people_id_conflicts(load(spark, data_dir).people)


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most visited pages (ties by smaller page id) with their owners."""
    t = load(spark, data_dir)
    return activity.top_pages(t.people, t.accesses, k=10)


def top_pages_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each owner country, the ``k`` most visited pages."""
    t = load(spark, data_dir)
    return activity.top_pages_per_country(t.people, t.accesses, k=10)


def country_visit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits from each visitor country to each page-owner country."""
    t = load(spark, data_dir)
    return activity.country_visit_matrix(t.people, t.accesses)


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: distinct pages visited and total visits."""
    t = load(spark, data_dir)
    return activity.visit_summary(t.people, t.accesses)


def visit_summary_by_access_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: distinct access ids among their visits and total visits."""
    t = load(spark, data_dir)
    return activity.visit_summary(t.people, t.accesses, distinct_on="access_id")


def visited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every member or visitor id: sorted distinct pages visited and total visits."""
    t = load(spark, data_dir)
    return activity.visited_pages(t.people, t.accesses)


def connected_non_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on side A of some friendship who never made any page access."""
    t = load(spark, data_dir)
    return activity.connected_non_visitors(t.people, t.friendships, t.accesses)


def inactive_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with no access at most ``days`` whole days old at ``as_of`` (now when ``None``)."""
    t = load(spark, data_dir)
    return activity.inactive_people(t.people, t.accesses, DEFAULT_AS_OF, days=90)


def recent_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows at most ``days`` whole days old at ``as_of`` (now when ``None``); future rows pass,
    null times do not.
    """
    return activity.recent_accesses(load(spark, data_dir).accesses, DEFAULT_AS_OF, days=90)


def access_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed access with its age in whole 24-hour periods at ``as_of``."""
    return activity.access_ages(load(spark, data_dir).accesses, DEFAULT_AS_OF)


def daily_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of access time: visits, distinct visitors, distinct pages."""
    return activity.daily_access_counts(load(spark, data_dir).accesses)


def visitor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: first and last visit, number of visits and active calendar days."""
    return activity.visitor_activity_span(load(spark, data_dir).accesses)


def access_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct visitors per kind of access, ignoring case and surrounding spaces."""
    return activity.access_type_counts(load(spark, data_dir).accesses)


def page_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner details of every visited page; nulls where the page has no profile."""
    t = load(spark, data_dir)
    return activity.page_owners(t.people, t.accesses)


def page_visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visited page: distinct visitors, total visits, first and last visit."""
    return activity.page_visitor_summary(load(spark, data_dir).accesses)


def self_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who visited their own page, with how often."""
    return activity.self_visits(load(spark, data_dir).accesses)


def person_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: profile rows, edges as side A, visits made and visits received."""
    t = load(spark, data_dir)
    return activity.person_activity_counts(t.people, t.friendships, t.accesses)


def sampled_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample: each row kept independently with probability ``fraction``."""
    return activity.sampled_accesses(load(spark, data_dir).accesses, fraction=0.01, seed=42)


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the friendship rows where they stand on side A (every row counts)."""
    t = load(spark, data_dir)
    return friends.friend_counts(t.people, t.friendships)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected degree of every id in the friendship table."""
    return friends.degrees(load(spark, data_dir).friendships)


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ids with an edge, total degree, mean degree (null when empty), max degree."""
    return friends.degree_stats(load(spark, data_dir).friendships)


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids have each degree."""
    return friends.degree_histogram(load(spark, data_dir).friendships)


def degree_above_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose degree over both endpoints is strictly above ``threshold``."""
    return friends.degree_above(load(spark, data_dir).friendships, threshold=1)


def degree_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose degree is strictly above the mean degree of ids with an edge."""
    return friends.degree_above_average(load(spark, data_dir).friendships)


def friendless_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in no friendship row on either side."""
    t = load(spark, data_dir)
    return friends.friendless_people(t.people, t.friendships)


def friend_counts_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the distinct other ids linked to them in either orientation."""
    t = load(spark, data_dir)
    return friends.friend_counts_undirected(t.people, t.friendships)


def friends_never_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with declared friends (side B of their side-A rows) whose pages they never visited."""
    t = load(spark, data_dir)
    return friends.friends_never_visited(t.people, t.friendships, t.accesses)


def simple_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """No self-loops and one row per unordered pair: the row smallest by (friendship_date, rel_id,
    person_a, description), nulls last, returned unchanged.
    """
    return friends.simple_friendships(load(spark, data_dir).friendships)


def visits_between_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: visits to friends' pages and visits to other pages."""
    t = load(spark, data_dir)
    return friends.visits_between_friends(t.friendships, t.accesses)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id with at least one friend, the triangles it belongs to (0 when none)."""
    return friends.friend_triangles(load(spark, data_dir).friendships)


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every friend pair (smaller id first), the friends they have in common."""
    return friends.mutual_friend_counts(load(spark, data_dir).friendships)


def friend_of_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, up to ``k`` non-friends ranked by mutual friends, then smaller id."""
    return friends.friend_of_friend_suggestions(load(spark, data_dir).friendships, k=10)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by a reference column that no people row has, with how often each is used."""
    t = load(spark, data_dir)
    return quality.orphan_references(t.people, t.friendships, t.accesses)


def repeated_access_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access ids on more than one row: row count and number of distinct whole rows."""
    return quality.repeated_access_ids(load(spark, data_dir).accesses)


def country_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<code>\t<n_people>`` per non-null country code, ordered by the code as text."""
    return reports.country_report_lines(load(spark, data_dir).people)


def top_pages_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ID:<id>\tName:<name>\tNationality:<nationality>`` per top page, in rank order."""
    t = load(spark, data_dir)
    return reports.top_pages_report_lines(t.people, t.accesses, k=10)


def friend_count_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<name>\t<n_friends>`` per member, ordered by person id as text."""
    t = load(spark, data_dir)
    return reports.friend_count_report_lines(t.people, t.friendships)


def visit_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<name>\tUnique Pages: <d> Total Visits: <n>`` per member, ordered by person id as text."""
    t = load(spark, data_dir)
    return reports.visit_report_lines(t.people, t.accesses)


# Member whose degrees of separation are reported by default: id 1, one of
# the well-known members.
DEFAULT_HOPS_SOURCE = 1
DEFAULT_CORE_K = 3


def page_rank_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every visitor and page over the visit graph weighted by visit counts."""
    return activity.page_rank_visits(load(spark, data_dir).accesses)


def approx_distinct_visitors_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null visitors per page, from HyperLogLog sketches."""
    return activity.approx_distinct_visitors_per_page(load(spark, data_dir).accesses)


def approx_distinct_visitors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null visitors in the whole log (relative standard error 0.4% at 16)."""
    return activity.approx_distinct_visitors_total(load(spark, data_dir).accesses)


def approx_visits_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of visits per visitor (rank error about 1/accuracy), one row per quantile."""
    return activity.approx_visits_quantiles(load(spark, data_dir).accesses)


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least ``phi`` of all visits, found with bounded memory per task."""
    return activity.approx_heavy_pages(load(spark, data_dir).accesses, phi=0.01, eps=0.001)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits split where more than ``gap_minutes`` pass without a visit."""
    return activity.visit_sessions(load(spark, data_dir).accesses, gap_minutes=30)


def _distinct_members(spark: SparkSession, data_dir: str) -> int:
    return load(spark, data_dir).people.select("person_id").distinct().count()


def generate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic profiles as the data set has members (seed 42)."""
    t = load(spark, data_dir)
    return generate.generate_people(t.countries, t.hobbies, _distinct_members(spark, data_dir), seed=42)


def generate_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many simple edges among the data set's members as it has friendship rows (seed 42)."""
    t = load(spark, data_dir)
    return generate.generate_friendships(t.people, t.friendships.count(), seed=42)


def generate_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic accesses among the data set's members as it has access rows (seed 42)."""
    t = load(spark, data_dir)
    return generate.generate_accesses(t.people, t.accesses.count(), seed=42)


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full synthetic data set the size of the given one, written under the checkpoint folder."""
    from socialframe.session import scratch_path

    t = load(spark, data_dir)
    sizes = {"people": _distinct_members(spark, data_dir), "friendships": t.friendships.count(),
             "accesses": t.accesses.count()}
    return generate.generate_dataset(spark, t.countries, t.hobbies, sizes, seed=42,
                                     out_dir=scratch_path(spark, "dataset"))


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(table_name, line)``: every row of the three tables as one comma-separated line."""
    t = load(spark, data_dir)
    return generate.export_tables_csv(t.people, t.friendships, t.accesses, header=False)


# Streaming views: each runs its stream over the access table until all of
# it has arrived (a micro-batch job with an ``availableNow`` trigger), with
# tables and checkpoints in a fresh folder under the checkpoint folder, and
# returns the view as it then stands.


def _run_stream(spark: SparkSession, data_dir: str, name: str):
    from socialframe.session import is_folder, scratch_path
    from socialframe.streaming import access_stream as S

    base = scratch_path(spark, name)
    table = f"{data_dir.rstrip('/')}/accesses.parquet"
    # A table of many files is a folder; a single file is found by its name in the folder it is in.
    stream = S.access_stream(spark, table) if is_folder(spark, table) else S.access_stream(spark, data_dir, glob="accesses.parquet")
    return S, stream, base


def nationality_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose nationality differs from the countries table's word for their code."""
    t = load(spark, data_dir)
    return quality.nationality_code_mismatches(t.people, t.countries)


def hobby_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per hobby category; hobbies are matched to the vocabulary ignoring case and surrounding
    spaces, and unmatched or missing hobbies count under a null category. The vocabulary is a fixed
    240-row table, so it is broadcast.
    """
    t = load(spark, data_dir)
    return members.hobby_category_counts(t.people, t.hobbies)


def future_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor (null visitor as its own row), accesses dated after ``as_of`` and the latest such
    time.
    """
    return activity.future_accesses(load(spark, data_dir).accesses, DEFAULT_AS_OF)


def reciprocal_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member pairs (smaller id first) who each visited the other's page, with visits each way."""
    return activity.reciprocal_visits(load(spark, data_dir).accesses)


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` members who made the most visits (ties by smaller id), with their names."""
    t = load(spark, data_dir)
    return activity.top_visitors(t.people, t.accesses, k=10)


def weekly_page_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per page per week (weeks start on Monday, no zone) with the previous week's visits (0
    when the page had none) and the change.
    """
    return activity.weekly_page_trend(load(spark, data_dir).accesses)


def friendship_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``friendship_date`` bucket: friendship rows dated in it, pairs first linked in it
    (self-loops excluded) and the running total of distinct pairs so far.
    """
    return friends.friendship_growth(load(spark, data_dir).friendships)


def possible_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of members in one country whose names differ by at most two characters."""
    return members.possible_duplicate_members(load(spark, data_dir).people, max_distance=2)


def load_exported_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of people, friendships and accesses, after a way through exported text files."""
    from socialframe.session import scratch_path

    t, path = load(spark, data_dir), scratch_path(spark, "export")
    generate.write_tables_csv(t.people, t.friendships, t.accesses, path)
    return generate.load_exported_tables(spark, path)


def load_landed_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good landed link with its outcome, after adding the accepted ones to the friendships."""
    from socialframe.session import scratch_path

    t, path = load(spark, data_dir), scratch_path(spark, "links")
    landing.apply_friendship_files(t.people, t.friendships, t.landing_lines, path)
    return spark.read.parquet(f"{path}/links")


def store_accesses_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits, those of the log and those landed, from a log stored by day."""
    from socialframe.session import scratch_path

    t, path = load(spark, data_dir), scratch_path(spark, "day-log")
    landing.add_to_day_log(t.accesses, f"{path}/log")
    landing.apply_access_files(t.landing_lines, f"{path}/log", f"{path}/rejects")
    return landing.read_day_log(spark, f"{path}/log")


def update_member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every member after applying the landed people files."""
    from socialframe.session import scratch_path

    t, path = load(spark, data_dir), scratch_path(spark, "directory")
    landing.apply_people_files(t.people, t.landing_lines, path)
    return landing.read_member_history(spark, path)


def refresh_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's friends and visits, after bringing a stored report up to date with the landed files."""
    from socialframe.session import scratch_path

    t, path = load(spark, data_dir), scratch_path(spark, "report")
    member_report.start_member_report(t.people, t.friendships, t.accesses, path)
    member_report.add_landed_files(t.landing_lines, path)
    return member_report.read_member_report(spark, path)


def friend_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's 20 latest visits by friends."""
    t = load(spark, data_dir)
    return feeds.friend_activity_feed(t.friendships, t.accesses, DEFAULT_AS_OF, k=20)


def page_suggestions_from_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For everyone with friends, ten pages that most of them visited and they themselves never did."""
    t = load(spark, data_dir)
    return feeds.page_suggestions_from_friends(t.friendships, t.accesses, k=10)
