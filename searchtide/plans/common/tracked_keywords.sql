-- The keywords in any used slot.
SELECT DISTINCT keyword FROM {{used_slots}}
