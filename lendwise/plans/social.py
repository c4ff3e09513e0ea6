"""Members and the social graph: friends, pending requests, profile visibility,
member search, direct-message pairs, the conversation directory, channel rosters,
guild layout and membership repair.

Friend pairs are keyed by ``(least(a, b), greatest(a, b))`` so both directions of
a friendship meet in one equi-join instead of an OR join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.text import fold, literal_contains, norm_key, strip
from lendwise.operators.overlap import top_partners
from lendwise.operators.ranking import month_bucket, rank_within, top_k
from lendwise.operators.reasons import first_failure
from lendwise.sources.tables import Tables

PUBLIC_ID_OFFSET = 1_000_000_000
GLOBAL_CHANNEL = 1
DEFAULT_GOAL_BOOKS = 12


def _status(col: str = "status"):
    return norm_key(col)


def pair_key(a: str, b: str):
    return F.least(a, b).alias("_lo"), F.greatest(a, b).alias("_hi")

# ---------------------------------------------------------------- friends


def friends_df(friend_requests: DataFrame, users: DataFrame) -> DataFrame:
    acc = friend_requests.filter((_status() == "accepted") & (F.col("sender_id") != F.col("receiver_id")))
    both = (acc.select(F.col("sender_id").alias("user_id"), F.col("receiver_id").alias("friend_id"), "created_at")
            .unionByName(acc.select(F.col("receiver_id").alias("user_id"), F.col("sender_id").alias("friend_id"),
                                    "created_at")))
    pairs = both.groupBy("user_id", "friend_id").agg(F.min("created_at").alias("since"))
    known = users.select("user_id")
    return (pairs.join(known, "user_id", "left_semi")
            .join(users.select(F.col("user_id").alias("friend_id"), F.col("name").alias("friend_name")), "friend_id")
            .select("user_id", "friend_id", "friend_name", "since"))


def friends(spark: SparkSession, base: str) -> DataFrame:
    """Every member's friends from accepted requests in either direction."""
    t = Tables(spark, base)
    return friends_df(t.friend_requests, t.users)


FRIENDS_SQL = """
WITH a AS (SELECT * FROM friend_requests WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'accepted' AND sender_id <> receiver_id),
b AS (SELECT sender_id AS user_id, receiver_id AS friend_id, created_at FROM a UNION ALL SELECT receiver_id, sender_id, created_at FROM a),
p AS (SELECT user_id, friend_id, min(created_at) AS since FROM b GROUP BY 1, 2)
SELECT p.user_id, p.friend_id, f.name AS friend_name, p.since FROM p
JOIN users u ON u.user_id = p.user_id JOIN users f ON f.user_id = p.friend_id
"""


def suggest_friends_df(friend_requests: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Non-friends with the most friends in common.

    Left out are members who take no requests and pairs with a request still pending.
    """
    met = friends_df(friend_requests, users).select("user_id", "friend_id")
    pending = friend_requests.filter(_status() == "pending")
    ties = (met.select(F.col("user_id").alias("item"), F.col("friend_id").alias("other"))
            .union(pending.select("sender_id", "receiver_id")).union(pending.select("receiver_id", "sender_id")).distinct())
    closed = users.filter(~F.col("allow_requests")).select(F.col("user_id").alias("other"))

    def eligible(pairs: DataFrame) -> DataFrame:
        return pairs.join(ties, ["item", "other"], "left_anti").join(closed, "other", "left_anti")

    best = top_partners(met, "user_id", "friend_id", lambda shared, own, other: shared, k, eligible=eligible)
    return best.select(F.col("item").alias("user_id"), "rank", F.col("other").alias("suggested_id"), F.col("shared").alias("mutual_friends"))


def suggest_friends(spark: SparkSession, base: str) -> DataFrame:
    """For each member, the ten non-friends with whom they have the most friends in common."""
    t = Tables(spark, base)
    return suggest_friends_df(t.friend_requests, t.users)


SUGGEST_FRIENDS_SQL = """
WITH q AS (SELECT sender_id AS a, receiver_id AS b, lower(trim(status)) AS state FROM friend_requests),
t AS (SELECT a, b, state FROM q UNION ALL SELECT b, a, state FROM q),
f AS (SELECT DISTINCT a, b FROM t WHERE state = 'accepted' AND a <> b AND a IN (SELECT user_id FROM users) AND b IN (SELECT user_id FROM users)),
c AS (SELECT x.a AS user_id, y.b AS suggested_id, COUNT(*) AS mutual_friends FROM f x JOIN f y ON x.b = y.a AND x.a <> y.b
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.a = x.a AND f.b = y.b)
        AND NOT EXISTS (SELECT 1 FROM t WHERE t.a = x.a AND t.b = y.b AND t.state = 'pending')
        AND y.b NOT IN (SELECT user_id FROM users WHERE NOT allow_requests) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, suggested_id) AS INTEGER) AS rank, suggested_id, mutual_friends
FROM c QUALIFY rank <= 10
"""


def pending_inbox_df(friend_requests: DataFrame, users: DataFrame) -> DataFrame:
    pend = friend_requests.filter(_status() == "pending")
    rows = (pend.join(users.select(F.col("user_id").alias("receiver_id")), "receiver_id", "left_semi")
            .join(users.select(F.col("user_id").alias("sender_id"), F.col("name").alias("sender_name")), "sender_id")
            .select(F.col("receiver_id").alias("user_id"), F.col("id").alias("request_id"), "sender_id",
                    "sender_name", "created_at"))
    ranked = rank_within(rows, ["user_id"], [F.desc("created_at"), F.desc("request_id")],
                         bucket=month_bucket("created_at"), bucket_desc=True)
    return ranked.select("user_id", "request_id", "sender_id", "sender_name", "created_at", "rank")


def pending_inbox(spark: SparkSession, base: str) -> DataFrame:
    """Each member's inbox of pending friend requests, newest first, duplicates kept."""
    t = Tables(spark, base)
    return pending_inbox_df(t.friend_requests, t.users)


PENDING_INBOX_SQL = """
SELECT r.receiver_id AS user_id, r.id AS request_id, r.sender_id, s.name AS sender_name, r.created_at,
  CAST(row_number() OVER (PARTITION BY r.receiver_id ORDER BY r.created_at DESC, r.id DESC) AS INTEGER) AS rank
FROM friend_requests r JOIN users s ON s.user_id = r.sender_id JOIN users t ON t.user_id = r.receiver_id
WHERE lower(regexp_replace(r.status, '^\\s+|\\s+$', '', 'g')) = 'pending'
"""


def pair_flags(friend_requests: DataFrame) -> DataFrame:
    """Per unordered pair: accepted in either direction, pending low->high, pending high->low."""
    st = _status()
    lo, hi = pair_key("sender_id", "receiver_id")
    low_sends = F.col("sender_id") < F.col("receiver_id")
    return (friend_requests.select(lo, hi, st.alias("_st"), low_sends.alias("_low_sends"))
            .groupBy("_lo", "_hi").agg(
                F.max(F.col("_st") == "accepted").alias("_accepted"),
                F.max((F.col("_st") == "pending") & F.col("_low_sends")).alias("_pend_lo_hi"),
                F.max((F.col("_st") == "pending") & ~F.col("_low_sends")).alias("_pend_hi_lo")))


def visible_profiles_df(friend_requests: DataFrame, users: DataFrame) -> DataFrame:
    pairs = (friend_requests.select(F.col("sender_id").alias("viewer_id"), F.col("receiver_id").alias("target_id"))
             .distinct()
             .join(users.select(F.col("user_id").alias("viewer_id")), "viewer_id", "left_semi")
             .join(users.select(F.col("user_id").alias("target_id"), "is_public"), "target_id"))
    flags = pair_flags(friend_requests)
    keyed = pairs.select("*", *pair_key("viewer_id", "target_id")).join(flags, ["_lo", "_hi"], "left")
    viewer_is_low = F.col("viewer_id") < F.col("target_id")
    sent = F.when(viewer_is_low, F.col("_pend_lo_hi")).otherwise(F.col("_pend_hi_lo"))
    received = F.when(viewer_is_low, F.col("_pend_hi_lo")).otherwise(F.col("_pend_lo_hi"))
    status = (F.when(F.coalesce("_accepted", F.lit(False)), "friends")
              .when(F.coalesce(sent, F.lit(False)), "sent")
              .when(F.coalesce(received, F.lit(False)), "received").otherwise("none"))
    visible = F.coalesce(F.col("is_public"), F.lit(False)) | (F.col("viewer_id") == F.col("target_id"))
    return keyed.select("viewer_id", "target_id", visible.alias("visible"), status.alias("status"),
                        F.when(visible, F.lit(DEFAULT_GOAL_BOOKS)).cast("int").alias("goal_books"))


def visible_profiles(spark: SparkSession, base: str) -> DataFrame:
    """For (viewer, target) pairs: profile visibility and friendship status."""
    t = Tables(spark, base)
    return visible_profiles_df(t.friend_requests, t.users)


VISIBLE_PROFILES_SQL = """
WITH fr AS (SELECT *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS st FROM friend_requests),
p AS (SELECT DISTINCT sender_id AS viewer_id, receiver_id AS target_id FROM friend_requests),
q AS (SELECT p.viewer_id, p.target_id, (COALESCE(t.is_public, false) OR p.viewer_id = p.target_id) AS visible,
  CASE WHEN EXISTS (SELECT 1 FROM fr WHERE st = 'accepted' AND ((sender_id = p.viewer_id AND receiver_id = p.target_id) OR (sender_id = p.target_id AND receiver_id = p.viewer_id))) THEN 'friends'
       WHEN EXISTS (SELECT 1 FROM fr WHERE st = 'pending' AND sender_id = p.viewer_id AND receiver_id = p.target_id) THEN 'sent'
       WHEN EXISTS (SELECT 1 FROM fr WHERE st = 'pending' AND sender_id = p.target_id AND receiver_id = p.viewer_id) THEN 'received'
       ELSE 'none' END AS status
  FROM p JOIN users v ON v.user_id = p.viewer_id JOIN users t ON t.user_id = p.target_id)
SELECT viewer_id, target_id, visible, status, CAST(CASE WHEN visible THEN 12 END AS INTEGER) AS goal_books FROM q
"""


def search_users_df(users: DataFrame, q: str = "#1000000005", k: int = 10) -> DataFrame:
    query = q.strip()
    if len(query) < 2:
        return top_k(users.select("user_id", "name", "role").limit(0), [F.asc("user_id")], k).select(
            "rank", "user_id", "name", "role")
    digits = "".join(ch for ch in query if ch != "#" and not ch.isspace())
    id_match = F.lit(False)
    if digits and all("0" <= ch <= "9" for ch in digits):
        value = int(digits)
        target = value - PUBLIC_ID_OFFSET if value >= PUBLIC_ID_OFFSET else value
        if target < 1 << 63:
            id_match = F.col("user_id") == F.lit(target)
    needle = fold(F.lit(query))
    text_match = (F.coalesce(literal_contains(fold(F.col("name")), needle), F.lit(False))
                  | F.coalesce(literal_contains(fold(F.col("role")), needle), F.lit(False)))
    hits = users.filter(id_match | text_match).select("user_id", "name", "role")
    return top_k(hits, [F.asc("user_id")], k).select("rank", "user_id", "name", "role")


def search_users(spark: SparkSession, base: str, q: str = "#1000000005") -> DataFrame:
    """Member search by public id, raw id, or name and role substring; ten results."""
    return search_users_df(Tables(spark, base).users, q)


SEARCH_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS rank, user_id, name, role FROM users
WHERE user_id = 5
   OR coalesce(contains(lower(strip_accents(name)), lower(strip_accents('#1000000005'))), false)
   OR coalesce(contains(lower(strip_accents(role)), lower(strip_accents('#1000000005'))), false)
ORDER BY user_id LIMIT 10
"""

# ---------------------------------------------------------------- direct messages


def dm_channels(channels: DataFrame) -> DataFrame:
    return channels.filter((F.col("name") == "DM") & F.col("guild_id").isNull()).select("channel_id")


def dm_pairs_df(channels: DataFrame, dm_participants: DataFrame) -> DataFrame:
    parts = dm_participants.select("channel_id", "user_id").distinct().join(dm_channels(channels), "channel_id",
                                                                           "left_semi")
    other = parts.select("channel_id", F.col("user_id").alias("partner_id"))
    return (parts.join(other, "channel_id").filter(F.col("user_id") != F.col("partner_id"))
            .select("channel_id", "user_id", "partner_id"))


def dm_pairs(spark: SparkSession, base: str) -> DataFrame:
    """For every direct-message channel, each participant's partner."""
    t = Tables(spark, base)
    return dm_pairs_df(t.channels, t.dm_participants)


DM_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT d.channel_id, d.user_id FROM dm_participants d JOIN channels c ON c.channel_id = d.channel_id
           WHERE c.name = 'DM' AND c.guild_id IS NULL)
SELECT a.channel_id, a.user_id, b.user_id AS partner_id FROM p a JOIN p b ON a.channel_id = b.channel_id AND a.user_id <> b.user_id
"""

# ---------------------------------------------------------------- request screening


def screen_friend_requests_df(attempts: DataFrame, friend_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Judge friend-request attempts ``(attempt_id, sender_id, target, attempted_at)``.

    The target text is a user id when it is all digits, else a name (first match by
    id, case and accents ignored).  Reasons in order: ``unknown`` target,
    ``not_accepting`` (requests switched off), ``self``, ``already_friends``
    (accepted either way), ``already_pending`` (pending either way, also by an earlier
    attempt of the batch); otherwise ``recorded``.  Only requests created before the attempt count, so a request
    that was rejected earlier may be sent again.
    """
    t = strip("target")
    by_id = (attempts.filter(t.rlike(r"^[0-9]+$"))
             .withColumn("receiver_id", t.try_cast("long")))
    by_name = attempts.filter(~t.rlike(r"^[0-9]+$")).withColumn("_key", fold(t))
    names = users.select(F.col("user_id").alias("receiver_id"), fold(strip("name")).alias("_key"))
    named = (by_name.join(names, "_key", "left").groupBy(*attempts.columns)
             .agg(F.min("receiver_id").alias("receiver_id")))
    resolved = by_id.unionByName(named)
    targets = users.select(F.col("user_id").alias("receiver_id"), F.lit(True).alias("_known"), "allow_requests")
    j = resolved.join(targets, "receiver_id", "left")
    # one timeline per pair: earlier requests (history) and the attempts, attempts first at
    # equal times so only strictly earlier requests count; running sums give what came before
    hist = friend_requests.select(*pair_key("sender_id", "receiver_id"), F.col("created_at").alias("_at"),
                                  (_status() == "accepted").cast("long").alias("_acc"),
                                  (_status() == "pending").cast("long").alias("_pend"),
                                  F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("attempt_id"))
    keyed = j.select("*", *pair_key("sender_id", "receiver_id"))
    marks = keyed.select("_lo", "_hi", F.col("attempted_at").alias("_at"), F.lit(0).cast("long").alias("_acc"),
                         F.lit(0).cast("long").alias("_pend"), F.lit(0).alias("_kind"), "attempt_id")
    timeline = rank_within(hist.unionByName(marks), ["_lo", "_hi"],
                           [F.asc("_at"), F.asc("_kind"), F.asc_nulls_last("attempt_id")], "_seq",
                           bucket=month_bucket("_at"), running={"_acc_before": "_acc", "_pend_before": "_pend"})
    prior = (timeline.filter(F.col("_kind") == 0)
             .select("attempt_id", (F.col("_acc_before") > 0).alias("_friends"),
                     (F.col("_pend_before") > 0).alias("_pending")))
    out = keyed.join(prior, "attempt_id", "left")
    reason = first_failure([
        (F.col("_known").isNull(), "unknown"),
        (~F.col("allow_requests"), "not_accepting"),
        (F.col("sender_id") == F.col("receiver_id"), "self"),
        (F.col("_friends"), "already_friends"),
        (F.col("_pending"), "already_pending"),
    ])
    judged = out.withColumn("_reason", reason)
    # The first new request of a pair is pending for all later ones; requests that the history holds are judged by it.
    stored = friend_requests.select(*pair_key("sender_id", "receiver_id"), F.col("created_at").alias("attempted_at")).distinct()
    at = F.struct("attempted_at", "attempt_id")
    first = (judged.filter(F.col("_reason").isNull()).join(stored, ["_lo", "_hi", "attempted_at"], "left_anti")
             .groupBy("_lo", "_hi").agg(F.min(at).alias("_first")))
    repeated = F.col("_reason").isNull() & (at > F.col("_first"))
    return judged.join(first, ["_lo", "_hi"], "left").select(
        "attempt_id", "sender_id", "target", "receiver_id",
        F.when(repeated, F.lit("already_pending")).otherwise(F.coalesce("_reason", F.lit("recorded"))).alias("decision"))


def screen_friend_requests(spark: SparkSession, base: str) -> DataFrame:
    """Judge every friend request in the log as an attempt against the requests before it."""
    t = Tables(spark, base)
    attempts = t.friend_requests.select(F.col("id").alias("attempt_id"), "sender_id",
                                        F.col("receiver_id").cast("string").alias("target"),
                                        F.col("created_at").alias("attempted_at"))
    return screen_friend_requests_df(attempts, t.friend_requests, t.users)

# ---------------------------------------------------------------- directory, roster, guilds


def guild_members_df(channels: DataFrame, dm_participants: DataFrame) -> DataFrame:
    """``guild_id, user_id``: everyone taking part in or creating a channel of the guild."""
    ch = channels.filter(F.col("guild_id").isNotNull())
    return (dm_participants.select("channel_id", "user_id").join(ch.select("channel_id", "guild_id"), "channel_id")
            .select("guild_id", "user_id")
            .unionByName(ch.filter(F.col("created_by").isNotNull()).select("guild_id", F.col("created_by").alias("user_id")))
            .distinct())


def conversation_directory_df(channels: DataFrame, dm_participants: DataFrame, users: DataFrame) -> DataFrame:
    """Per member: ``personal`` DMs (with the partner), ``group`` channels (private groups
    they take part in, the open channels of their guilds, and private guild channels that
    they take part in or created) and the ``public`` section.

    Public channels (open, outside guilds, not DMs) are the same for every member, so
    they are listed once with a NULL ``user_id`` instead of once per member.
    """
    parts = dm_participants.select("channel_id", "user_id").distinct()
    ch = channels.select("channel_id", "guild_id", "name", "is_private", "created_by")
    is_dm = (F.col("name") == "DM") & F.col("guild_id").isNull()
    personal = (dm_pairs_df(channels, dm_participants)
                .join(users.select(F.col("user_id").alias("partner_id"), F.col("name").alias("title")), "partner_id", "left")
                .join(ch.select("channel_id"), "channel_id")
                .select("user_id", F.lit("personal").alias("section"), "channel_id",
                        F.coalesce("title", F.lit("Direct message")).alias("title")))
    guild = F.col("guild_id").isNotNull()
    group = [F.col("user_id"), F.lit("group").alias("section"), F.col("channel_id"), F.col("name").alias("title")]
    private_groups = parts.join(ch.filter(~is_dm & F.col("is_private")), "channel_id").select(*group)
    open_guild = guild_members_df(channels, dm_participants).join(ch.filter(guild & ~F.col("is_private")), "guild_id").select(*group)
    own_guild = ch.filter(guild & F.col("created_by").isNotNull()).withColumn("user_id", F.col("created_by")).select(*group)
    public = (ch.filter(~is_dm & ~F.col("is_private") & F.col("guild_id").isNull())
              .select(F.lit(None).cast("long").alias("user_id"), F.lit("public").alias("section"), "channel_id",
                      F.col("name").alias("title")))
    rows = personal.unionByName(private_groups).unionByName(open_guild).unionByName(own_guild).unionByName(public).distinct()
    return rows.withColumn("public_id", F.col("channel_id") + F.lit(PUBLIC_ID_OFFSET))


def conversation_directory(spark: SparkSession, base: str) -> DataFrame:
    """Each member's conversations: personal DMs, public channels and group channels."""
    t = Tables(spark, base)
    return conversation_directory_df(t.channels, t.dm_participants, t.users)


def channel_roster_df(channels: DataFrame, dm_participants: DataFrame, users: DataFrame) -> DataFrame:
    """Members of every channel with their effective role and whether they can manage it.

    The global channel holds every user; private and non-guild channels hold their
    participants; other guild channels hold the guild's members, taken here as everyone
    taking part in or creating a channel of that guild.  A channel role beats the site
    role; site admins, the creator and channel admins can manage the channel.
    """
    parts = dm_participants.groupBy("channel_id", "user_id").agg(F.max("role").alias("channel_role"))
    ch = channels.select("channel_id", "guild_id", "is_private", "created_by")
    everyone = (users.select(F.lit(GLOBAL_CHANNEL).cast("long").alias("channel_id"), "user_id")
                .join(ch.filter(F.col("channel_id") == GLOBAL_CHANNEL).select("channel_id"), "channel_id", "left_semi"))
    own = (ch.filter((F.col("channel_id") != GLOBAL_CHANNEL) & (F.col("is_private") | F.col("guild_id").isNull()))
           .select("channel_id").join(parts.select("channel_id", "user_id"), "channel_id"))
    in_guild = (ch.filter((F.col("channel_id") != GLOBAL_CHANNEL) & ~F.col("is_private") & F.col("guild_id").isNotNull())
                .select("channel_id", "guild_id").join(guild_members_df(channels, dm_participants), "guild_id")
                .select("channel_id", "user_id"))
    members = everyone.unionByName(own).unionByName(in_guild).distinct()
    j = (members.join(parts, ["channel_id", "user_id"], "left")
         .join(users.select("user_id", "name", F.col("role").alias("site_role")), "user_id", "left")
         .join(ch.select("channel_id", "created_by"), "channel_id", "left"))
    role = F.coalesce("channel_role", "site_role")
    manage = ((F.col("site_role") == "admin") | (F.col("created_by") == F.col("user_id"))
              | (F.col("channel_role") == "admin"))
    return j.select("channel_id", "user_id", "name", role.alias("role"), F.coalesce(manage, F.lit(False)).alias("can_manage"))


def channel_roster(spark: SparkSession, base: str) -> DataFrame:
    """Members of every channel with their effective role and management right."""
    t = Tables(spark, base)
    return channel_roster_df(t.channels, t.dm_participants, t.users)


def guild_hierarchy_df(channels: DataFrame) -> DataFrame:
    """Each guild's channel groups by position, each with its channels by position.

    Flat rows: uncategorised channels come first as group ``Channels``; a group's
    position is the lowest position of its channels.
    """
    g = channels.filter(F.col("guild_id").isNotNull())
    groups = (g.groupBy("guild_id", "category_id").agg(F.min("position").alias("group_position"))
              .withColumn("group_name", F.when(F.col("category_id").isNull(), F.lit("Channels"))
                          .otherwise(F.format_string("Category %d", F.col("category_id")))))
    grouped = F.col("category_id").isNotNull()
    groups = rank_within(groups, ["guild_id"], [grouped, F.asc("group_position"), F.asc("category_id")], "group_rank",
                         bucket=F.struct(grouped.alias("g"), F.floor(F.col("group_position") / 1024).alias("p")))
    chans = g.select("guild_id", "category_id", "channel_id", "name", "type", "position")
    ranked = rank_within(chans, ["guild_id", "category_id"], [F.asc("position"), F.asc("channel_id")], "channel_rank",
                         bucket=F.floor(F.col("position") / 1024))
    return (ranked.join(groups, [ranked.guild_id.eqNullSafe(groups.guild_id), ranked.category_id.eqNullSafe(groups.category_id)])
            .select(ranked.guild_id, "group_rank", "group_name", ranked.category_id, "channel_rank", "channel_id",
                    "name", "type", "position"))


def guild_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Each guild's channel groups and channels, in display order."""
    return guild_hierarchy_df(Tables(spark, base).channels)

# ---------------------------------------------------------------- membership repair


def repair_memberships_df(channels: DataFrame, dm_participants: DataFrame, chat_events: DataFrame,
                          users: DataFrame) -> DataFrame:
    ch = channels.filter(F.col("channel_id") != GLOBAL_CHANNEL)
    creators = (ch.filter(F.col("created_by").isNotNull() & (F.col("is_private") | F.col("guild_id").isNull()))
                .select("channel_id", F.col("created_by").alias("user_id"), F.lit(True).alias("_creator")))
    posters = (chat_events.filter(F.col("kind") == "send").select("channel_id", "user_id").distinct()
               .join(ch.filter(F.col("guild_id").isNull()).select("channel_id"), "channel_id", "left_semi")
               .join(users.select("user_id"), "user_id", "left_semi"))
    needed = (creators.unionByName(posters.withColumn("_creator", F.lit(False)))
              .groupBy("channel_id", "user_id").agg(F.max("_creator").alias("_creator")))
    existing = dm_participants.groupBy("channel_id", "user_id").agg(
        F.max(F.coalesce(F.col("role") == "admin", F.lit(False))).alias("_has_admin"))
    j = needed.join(existing, ["channel_id", "user_id"], "left")
    action = (F.when(F.col("_has_admin").isNull(), "add")
              .when(F.col("_creator") & ~F.col("_has_admin"), "promote"))
    role = F.when(F.col("_creator"), "admin").otherwise("member")
    return j.select("channel_id", "user_id", action.alias("action"), role.alias("role")).filter(F.col("action").isNotNull())


def repaired_participants(dm_participants: DataFrame, changes: DataFrame) -> DataFrame:
    """New participants snapshot: added rows appended, promoted creators' rows set to admin."""
    promoted = changes.filter(F.col("action") == "promote").select("channel_id", "user_id", F.lit(True).alias("_p"))
    kept = (dm_participants.join(promoted, ["channel_id", "user_id"], "left")
            .select("channel_id", "user_id", F.when(F.col("_p"), F.lit("admin")).otherwise(F.col("role")).alias("role")))
    added = changes.filter(F.col("action") == "add").select("channel_id", "user_id", "role")
    return kept.unionByName(added)


def repair_memberships(spark: SparkSession, base: str) -> DataFrame:
    """Participants to add and creators to promote in non-guild and private channels."""
    t = Tables(spark, base)
    return repair_memberships_df(t.channels, t.dm_participants, t.chat_events, t.users)


REPAIR_MEMBERSHIPS_SQL = """
WITH ch AS (SELECT * FROM channels WHERE channel_id <> 1),
cr AS (SELECT channel_id, created_by AS user_id, true AS creator FROM ch WHERE created_by IS NOT NULL AND (is_private OR guild_id IS NULL)),
po AS (SELECT DISTINCT e.channel_id, e.user_id, false AS creator FROM chat_events e
       JOIN ch ON ch.channel_id = e.channel_id AND ch.guild_id IS NULL JOIN users u ON u.user_id = e.user_id WHERE e.kind = 'send'),
n AS (SELECT channel_id, user_id, bool_or(creator) AS creator FROM (SELECT * FROM cr UNION ALL SELECT * FROM po) GROUP BY 1, 2),
ex AS (SELECT channel_id, user_id, bool_or(COALESCE(role = 'admin', false)) AS has_admin FROM dm_participants GROUP BY 1, 2),
j AS (SELECT n.channel_id, n.user_id,
        CASE WHEN ex.has_admin IS NULL THEN 'add' WHEN n.creator AND NOT ex.has_admin THEN 'promote' END AS action,
        CASE WHEN n.creator THEN 'admin' ELSE 'member' END AS role
      FROM n LEFT JOIN ex ON ex.channel_id = n.channel_id AND ex.user_id = n.user_id)
SELECT * FROM j WHERE action IS NOT NULL
"""

# ---------------------------------------------------------------- invitations


def apply_invitations_df(friend_requests: DataFrame, channels: DataFrame, dm_participants: DataFrame) -> DataFrame:
    """Accepted friend requests become direct-message channels, once per pair.

    Pairs that already share a DM channel are left alone; every other accepted pair
    gets a new channel id (above the largest existing one, in pair order) and two
    participant rows.  Returns the new participant rows with their channel.
    """
    acc = (friend_requests.filter((_status() == "accepted") & (F.col("sender_id") != F.col("receiver_id")))
           .select(*pair_key("sender_id", "receiver_id")).distinct())
    existing = (dm_pairs_df(channels, dm_participants).filter(F.col("user_id") < F.col("partner_id"))
                .select(F.col("user_id").alias("_lo"), F.col("partner_id").alias("_hi")).distinct())
    fresh = acc.join(existing, ["_lo", "_hi"], "left_anti")
    top = channels.agg(F.coalesce(F.max("channel_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(fresh, [], [F.asc("_lo"), F.asc("_hi")], "_n",
                           bucket=F.floor(F.col("_lo") / 1000))
    with_ids = (numbered.withColumn("_max", top)
                .withColumn("channel_id", F.col("_max") + F.col("_n")))
    rows = (with_ids.select("channel_id", F.explode(F.array("_lo", "_hi")).alias("user_id"))
            .withColumn("role", F.lit("member")).withColumn("source", F.lit("friend")))
    return rows


def apply_invitations(spark: SparkSession, base: str) -> DataFrame:
    """New direct-message channels and participants for accepted friend requests."""
    t = Tables(spark, base)
    return apply_invitations_df(t.friend_requests, t.channels, t.dm_participants)
