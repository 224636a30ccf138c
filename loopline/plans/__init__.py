"""Jobs and named reports that read a data folder and return or write tables."""
