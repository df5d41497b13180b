"""Synthetic initial and incremental loads, small enough to verify by hand."""

from tests.builders import HEADER

INITIAL_CSV = f"""{HEADER}
0,1,"Ann Lee, Bo Ray",1999.0,Alpha,eng,4.00,u1,"A wonderful tale of magic, and ""wizards""."
1,2,Ann Lee,1999.0,Beta,eng,5.00,u2,"War is brutal.
History remembers."
2,3," Ann Lee ,, Ann Lee",1990.0,Gamma,fre,3.00,u3,NULL
3,4,Cy Orr,-725.0,Delta,xx,3.50,u4,null
4,5,Bo Ray,,Epsilon,,2.00,c:\\img,
5,6,NULL,2000.0,Zeta,eng,null,u6,Love is not happy.
6,bad,X,2000.0,BadId,eng,4.00,u7,x
7,8,X,2000.0,TooShort
8,9,X,2000.0,TooLong,eng,4.00,u9,x,extra
"""

INCREMENTAL_CSV = f"""{HEADER}
0,50001,"Di Fox, Ann Lee",2023.0,Eta,jpn,4.50,u,A happy romance.
1,50002,Di Fox,2024.0,Theta,kor,4.00,u,
2,50002,Di Fox,2024.0,Theta,kor,3.00,u,
3,50003,Ed Kim,1850.0,Iota,eng,3.00,u,
4,7,Low Id,2010.0,Kappa,spa,1.00,u,
"""

WORD_LISTS = {
    "opinion_words": [("wonderful", 1), ("happy", 1), ("brutal", -1), ("sad", -1)],
    "stop_words": [("a",), ("is",), ("the",), ("and",)],
}
