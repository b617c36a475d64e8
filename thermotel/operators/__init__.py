"""DataFrame transformations. None read from input paths, and most work with ``DataFrame.transform``."""
