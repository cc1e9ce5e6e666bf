"""Groups of wallets that pass a token around among themselves.

A wash trader may use several wallets, so that none of them resells quickly. Such wallets form a
strongly connected part of the graph of the token's transfers: from each, the token can reach every
other. Only wallets that send at least a twentieth of a token's transfers count, its *regulars*. There
are at most ``MOST_REGULARS`` of them per token, so each graph fits into a few numbers, however often
the token trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET
from washlens.operators.cleaning import dedup_transfers
from washlens.operators.history import HISTORY_SQL
from washlens.plans.session import stored

#: A regular sends at least one in this many of a token's transfers, so there are no more regulars.
MOST_REGULARS = 20
AMOUNT = "decimal(38,0)"


def reachable(links: Column) -> Column:
    """For each node, the nodes reachable from it, as bits; ``links`` holds its direct successors.

    Node by node, whoever reaches it also reaches what it reaches.
    """
    through = lambda rows, k: F.transform(rows, lambda r: F.when(F.getbit(r, k) == 1, r.bitwiseOR(F.get(rows, k))).otherwise(r))
    return F.aggregate(F.sequence(F.lit(0), F.size(links) - 1), links, through)


def trading_groups(transfers: DataFrame) -> DataFrame:
    """``nft_address, token_id, groups``: a map from each wallet of a group to the group's smallest wallet.

    Takes ``nft_address, token_id, seller, buyer``, none of them NULL. Groups have two wallets or more.
    """
    traded = transfers.groupBy(*ASSET, "seller", "buyer").agg(F.count("*").alias("n"))
    sent = traded.groupBy(*ASSET, "seller").agg(F.sum("n").alias("n"), F.count("*").alias("buyers"))
    total = sent.groupBy(*ASSET).agg(F.sum("n").alias("total"))
    often = sent.join(total, ASSET).where(F.col("n") * MOST_REGULARS >= F.col("total"))
    regulars = often.groupBy(*ASSET).agg(F.sort_array(F.collect_list("seller")).alias("wallets")).where("size(wallets) > 1")
    # Places from 0, in order of the addresses.
    place = lambda wallet: (F.array_position("wallets", F.col(wallet)) - 1).cast("int")
    ends = traded.join(regulars, ASSET).select(*ASSET, "wallets", place("seller").alias("a"), place("buyer").alias("b")).where("a >= 0 AND b >= 0")
    successors = ends.groupBy(*ASSET, "wallets", "a").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("next"))
    graphs = successors.groupBy(*ASSET, "wallets").agg(F.map_from_entries(F.collect_list(F.struct("a", "next"))).alias("next"))
    links = F.transform("wallets", lambda _, i: F.coalesce(F.element_at("next", i), F.lit(0).cast("long")))
    reached = graphs.withColumn("links", links).withColumn("reach", reachable(F.col("links")))
    # Node i's group: all nodes that it reaches and that reach it.
    places = F.sequence(F.lit(0), F.size("wallets") - 1)
    mutual = lambda i: F.filter(places, lambda j: (i != j) & (F.getbit(F.get("reach", i), j) == 1) & (F.getbit(F.get("reach", j), i) == 1))
    members = F.filter(F.transform(places, lambda i: F.struct(i.alias("i"), mutual(i).alias("others"))), lambda m: F.size(m["others"]) > 0)
    named = F.transform(members, lambda m: F.struct(F.get("wallets", m["i"]), F.get("wallets", F.least(m["i"], F.array_min(m["others"])))))
    return reached.select(*ASSET, F.map_from_entries(named).alias("groups")).where("size(groups) > 0")


def wallet_cluster_cycles(ledger: DataFrame) -> DataFrame:
    """One row per group of wallets that trade a token among themselves.

    ``first_wallet`` is the group's smallest address in lower case. ``transfer_count`` and
    ``traded_value`` cover the transfers with both ends in the group. Those that bring the token to a
    wallet which had sent it within the group by then, itself included, are ``round_trips``. Each
    event counts once; transfers without token id, seller or buyer don't count.
    """
    columns = [*ASSET, "timestamp", "block_number", "event_id", "transaction_value"]
    transfers = dedup_transfers(ledger).select(*columns, F.lower("from_address").alias("seller"), F.lower("to_address").alias("buyer"))
    transfers = stored(transfers.dropna(subset=["token_id", "seller", "buyer"]), "wallet-transfers")
    # One row per token on the right, so a token with many transfers can be split over tasks.
    grouped = transfers.join(trading_groups(transfers), ASSET)
    group_of = lambda wallet: F.element_at("groups", F.col(wallet))
    inside = grouped.where(group_of("seller") == group_of("buyer")).withColumn("first_wallet", group_of("seller"))
    inside = inside.drop("groups").withColumn("at", F.struct("timestamp", "block_number", "event_id"))
    first_sends = inside.groupBy(*ASSET, "seller").agg(F.min("at").alias("at"))
    first_sends = first_sends.groupBy(*ASSET).agg(F.map_from_entries(F.collect_list(F.struct("seller", "at"))).alias("first_sends"))
    trips = inside.join(first_sends, ASSET).withColumn("returns", F.col("at") >= F.element_at("first_sends", F.col("buyer")))
    return trips.groupBy(*ASSET, "first_wallet").agg(
        F.count_distinct("seller").alias("wallet_count"),
        F.count("*").alias("transfer_count"),
        F.count_if("returns").alias("round_trips"),
        F.coalesce(F.sum("transaction_value"), F.lit(0)).cast(AMOUNT).alias("traded_value"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``).

WALLET_CLUSTER_CYCLES_SQL = HISTORY_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, named AS (SELECT * FROM history WHERE token_id IS NOT NULL AND seller IS NOT NULL AND buyer IS NOT NULL)
, regulars AS (
    SELECT nft_address, token_id, wallet
    FROM (SELECT nft_address, token_id, seller AS wallet, count(*) AS n FROM named GROUP BY ALL)
    JOIN (SELECT nft_address, token_id, count(*) AS total FROM named GROUP BY ALL) USING (nft_address, token_id)
    WHERE n * 20 >= total
), links AS (
    SELECT DISTINCT t.nft_address, t.token_id, t.seller AS a, t.buyer AS b FROM named t
    JOIN regulars r ON (r.nft_address, r.token_id, r.wallet) = (t.nft_address, t.token_id, t.seller)
    JOIN regulars s ON (s.nft_address, s.token_id, s.wallet) = (t.nft_address, t.token_id, t.buyer)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.nft_address, r.token_id, r.a, l.b FROM reach r JOIN links l ON (l.nft_address, l.token_id, l.a) = (r.nft_address, r.token_id, r.b)
), members AS (
    SELECT x.nft_address, x.token_id, x.a AS wallet, least(x.a, min(x.b)) AS first_wallet
    FROM reach x JOIN reach y ON (y.nft_address, y.token_id, y.a, y.b) = (x.nft_address, x.token_id, x.b, x.a)
    WHERE x.a <> x.b GROUP BY x.nft_address, x.token_id, x.a
), inside AS (
    SELECT t.*, m.first_wallet FROM named t
    JOIN members m ON (m.nft_address, m.token_id, m.wallet) = (t.nft_address, t.token_id, t.seller)
    JOIN members o ON (o.nft_address, o.token_id, o.wallet, o.first_wallet) = (t.nft_address, t.token_id, t.buyer, m.first_wallet)
)
SELECT nft_address, token_id, first_wallet,
       (SELECT count(*) FROM members m WHERE (m.nft_address, m.token_id, m.first_wallet) = (i.nft_address, i.token_id, i.first_wallet)) AS wallet_count,
       count(*) AS transfer_count,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM inside e WHERE (e.nft_address, e.token_id, e.first_wallet, e.seller) = (i.nft_address, i.token_id, i.first_wallet, i.buyer)
             AND e.position <= i.position)) AS round_trips,
       coalesce(sum(transaction_value), 0)::DECIMAL(38,0) AS traded_value
FROM inside i GROUP BY nft_address, token_id, first_wallet
"""
