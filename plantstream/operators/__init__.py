"""DataFrame -> DataFrame operators over decoded sensor messages."""
