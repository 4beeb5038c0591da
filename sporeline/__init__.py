"""sporeline: curate, store and learn from labelled fungus-image datasets on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function (or a small group of
them) so that jobs chain with ``df.transform`` and let Catalyst plan the whole
pipeline: curation of observation exports into image manifests, download
planning under class quotas, image decoding and augmentation, catalog
enrichment, and fitting and scoring classifier heads on image features.
"""

__version__ = "0.1.0"
