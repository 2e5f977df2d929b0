"""Readers: the landing zone tables, stored tables and the ERP's HTTP export API."""
