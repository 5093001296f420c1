-- Deals now in stage 'discovery'.
SELECT id, dealstage, pipeline FROM current_deals WHERE dealstage = 'discovery'
