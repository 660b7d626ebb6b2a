"""Writers: lake months, file formats and catalog tables."""
