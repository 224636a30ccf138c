"""Writers for the feature table: headerless CSV and LIBSVM text."""
