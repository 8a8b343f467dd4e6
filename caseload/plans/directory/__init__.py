"""Jobs for the bilingual social services directory and the copied people table."""
