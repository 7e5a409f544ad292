"""DataFrame-to-DataFrame operators over decoded traces."""
