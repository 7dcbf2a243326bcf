"""Writers: versioned merge tables, the hourly archive, topic folders."""
