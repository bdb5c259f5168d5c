"""Jobs that prepare text corpora for language-model training.

Each module holds one operation as a function of DataFrames and a ``run_``
function that applies it to a folder of tables:

* ``html_text``       main text of web pages
* ``leaks``           benchmark passages inside documents
* ``url_lists``       dated allow and block lists at the time of each capture
* ``vector_copies``   near-duplicate embeddings
* ``secret_scan``     credentials in text, false positives removed
* ``shingle_join``    near-duplicate documents by exact n-gram Jaccard
* ``token_files``     token ids in seekable compressed files
* ``license_scan``    license texts and phrases
* ``mixing``          sources mixed to target weights
* ``toxicity``        toxic documents
* ``exact_copies``    documents equal but for white space
* ``phrases``         words that stand together more often than by chance
* ``middle_filling``  documents rearranged to fill in their middle

``words``, ``components``, ``tiles`` and ``stored`` are shared by them.
"""
