"""Edit distance within a small bound, as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.texts import let


def within_edits(one: Column, other: Column, most: int) -> Column:
    """Whether at most `most` insertions, deletions or substitutions turn one string into the other.

    Bit-parallel over a band: for each character of `other`, a few bits hold the vertical
    differences of the distance table in the rows within `most` of the diagonal.
    """
    width = 2 * most + 2
    every = (1 << width) - 1

    def bit(word: Column, at: Column) -> Column:
        return F.getbit(word, at).cast("int")

    def chars(s: Column) -> Column:
        # a common head keeps the table's first rows inside the band for very short strings
        return F.split(F.concat(F.lit("\x01" * (most + 1)), s), "")

    def distance(a: Column, b: Column) -> Column:
        turn = F.size(a) - most  # columns before it follow the band's lower edge, later ones the last row

        def step(state: Column, pair: Column) -> Column:
            i, char = pair["i"], pair["c"]
            rows = [F.when(F.get(a, i + (most - width + 1 + t)) == char, 1 << t).otherwise(0) for t in range(width)]
            same = sum(rows[1:], rows[0]).cast("long")

            def moved(x: Column) -> Column:
                vp, vn = state["vp"], state["vn"]
                zero = (((x.bitwiseAND(vp) + vp).bitwiseXOR(vp)).bitwiseOR(x).bitwiseOR(vn)).bitwiseAND(F.lit(every))

                def finish(d0: Column) -> Column:
                    hp = vn.bitwiseOR(F.lit(every) - d0.bitwiseOR(vp))
                    hn = d0.bitwiseAND(vp)
                    down = F.shiftright(d0, 1)
                    row = F.greatest(F.lit(width - 2) - (i - turn), F.lit(0))
                    change = F.when(i < turn, 1 - bit(d0, F.lit(width - 1))).otherwise(bit(hp, row) - bit(hn, row))
                    return F.struct(
                        hn.bitwiseOR(F.lit(every) - down.bitwiseOR(hp)).alias("vp"),
                        down.bitwiseAND(hp).alias("vn"),
                        (state["d"] + change).alias("d"),
                    )

                return let(zero, finish)

            return let(same, moved)

        start = F.struct(
            F.lit(every - (1 << (width - most - 1)) + 1).cast("long").alias("vp"),
            F.lit(0).cast("long").alias("vn"),
            F.lit(most).alias("d"),
        )
        columns = F.transform(b, lambda c, i: F.struct(i.alias("i"), c.alias("c")))
        return F.aggregate(columns, start, step, lambda s: s["d"])

    near = F.abs(F.length(one) - F.length(other)) <= most
    return near & let(chars(one), lambda a: let(chars(other), lambda b: distance(a, b) <= most))
