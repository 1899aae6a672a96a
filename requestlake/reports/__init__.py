"""Reports and audits over current requests (silver) and over the archive of daily extracts."""
