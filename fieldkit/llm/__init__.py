"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and
the query that applies it to the ``documents`` or ``pages`` table:

* ``langid``      language of a text by a byte convolutional network
* ``exact``       exact copies, with frequent texts split off and removed map-side
* ``near``        near copies by Order MinHash and banded alignment
* ``lines``       repeated line runs by a suffix array over line ids
* ``urls``        allow/block verdicts by rules and a logistic regression
* ``quality``     document quality by a conditional random field over lines
* ``leaks``       benchmark passages by greedy string tiling
* ``shards``      balanced shards by a minimax contiguous partition
* ``sequences``   token sequences in Arrow files
* ``packing``     best-fit packing of token pieces into training sequences
* ``negatives``   hard negatives of embeddings, from disjoint slots of scores
* ``infilling``   fill-in-the-middle texts, cut with compressed sets of line ends
* ``chats``       formatted conversations from the best branches of reply trees
"""
