"""Writers: partition replacement, versioned publication, history appends and
a transactional JDBC report sink."""
