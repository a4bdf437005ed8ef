"""Text corpus preparation for language model training. Nothing else in the library imports this package.

``main_text``        main content extraction from web pages, using a minimum cut
``language``         language identification with bit-sliced Bloom filters
``quality``          quality scoring with two compression dictionaries
``toxicity``         toxicity scoring with two Kneser-Ney models
``simhash``          near-duplicate detection, using a self-join of binary tries
``repeats``          detection of passages duplicated from earlier documents, using suffix arrays
``word_repeats``     detection of word sequences duplicated from earlier documents, with a count-min prefilter
``decontamination``  fuzzy matching of benchmark items against documents by edit distance
``token_counts``     unigram token counts, computed over a trie of pre-tokens
``packing``          training sequence packing, using best-fit decreasing
``nearest``          exact top-k inner product search, using a Voronoi join
``collocations``     collocation extraction from the tiled counts of ``phrases``
``centroids``        k-means with an incrementally updated distance matrix
``jobs``             jobs that run each of these on a directory of tables
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
