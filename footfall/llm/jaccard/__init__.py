"""An exact Jaccard self-join on word shingles that shares computation between similar sets.

It follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017), in four steps:

1. `sets` sorts each document's shingles by ascending frequency and drops those unique to it.
2. `packs` delta-encodes highly similar sets against one of them, the anchor.
3. `index` finds candidate pack pairs using an inverted index with positional filtering.
4. `answers` computes an anchor's intersection sizes and derives the rest of its pack's from deltas.

`join` orchestrates these steps.
"""
