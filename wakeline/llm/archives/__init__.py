"""Web archives packaged as ZIP files (WACZ): ZIP_STORED WARC members plus CDXJ indexes.

Tasks open packages through PyArrow file systems because Spark's built-in readers do not support
byte-range reads. Object store credentials come from the executor environment.
"""
